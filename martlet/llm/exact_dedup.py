"""Exact deduplication that shuffles only rows whose text may occur twice.

The first pass over the digests counts hits of Bloom filter cells: two bits for each
row, in one block of the filter. Cells hit more than once become bitmaps of a bounded size. The second
pass tests each row against them. A row with a cell that nothing else hit has no copy and goes
straight to the result; the others meet their copies in one exchange on the digest.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.bitmaps import filter_bits
from martlet.sources import materialize, read_table

BLOCK_BITS = 32768  # of one bitmap


def text_digest(text: Column | str) -> Column:
    """SHA-256 (hex) of the text with each run of space and the characters 9 to 13 replaced by one space; NULL is empty text."""
    plain = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.sha2(F.regexp_replace(plain, r"[\x20\x09-\x0D]+", " "), 256)


def _cells(digest: Column | str, blocks: int) -> tuple[Column, list[Column]]:
    """Filter block of a digest and its two bits there."""
    h = F.xxhash64(digest)
    bit = lambda shift: F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(BLOCK_BITS - 1))
    return F.shiftrightunsigned(h, 30).bitwiseAND(F.lit(blocks - 1)), [bit(0), bit(15)]


def repeated_cells(digests: DataFrame, column: str, rows: int) -> tuple[DataFrame, int]:
    """``(bitmaps, blocks)``: the cells that more than one row hits, one bitmap of 4 KB a block, 64 MB at most."""
    blocks = filter_bits(rows) // BLOCK_BITS
    block, bits = _cells(column, blocks)
    hits = digests.select(block.alias("block"), F.explode(F.array(*bits)).alias("bit")).groupBy("block", "bit").count()
    maps = hits.where("count > 1").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    return materialize(maps), blocks


def flag_possible_copies(rows: DataFrame, column: str, bitmaps: DataFrame, blocks: int) -> DataFrame:
    """Adds ``__copies``: whether the digest in ``column`` may occur twice; never false for one that does."""
    block, bits = _cells(column, blocks)
    cells = bitmaps.select(F.col("block").alias("__block"), F.col("bits").alias("__bits"))
    is_set = lambda bit: F.shiftright(
        F.conv(F.hex(F.col("__bits").substr((F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int"),
        0,
    ).bitwiseAND(F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (bit.bitwiseAND(F.lit(7)) + 1).cast("int")))
    joined = rows.withColumn("__block", block).join(F.broadcast(cells), "__block", "left")
    flag = F.coalesce((is_set(bits[0]) > 0) & (is_set(bits[1]) > 0), F.lit(False))
    return joined.withColumn("__copies", flag).drop("__block", "__bits")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id with an equal text, NULL if no row of the group has an id; ``group_size`` counts
    rows. Rows that repeat both the id and the text of the one that stays are all marked ``kept``. Other columns
    of ``docs`` are not read.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")))
    flagged = flag_possible_copies(prints, "digest", *repeated_cells(prints, "digest", prints.count()))
    single = flagged.where("not __copies").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "digest"
    )
    several = flagged.where("__copies").select("id", "digest")
    groups = several.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    every = single.unionByName(several.join(groups, "digest"))
    return every.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the smallest id.

    Of rows that repeat that id too, one stays. Only rows that may have a copy are shuffled.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")))
    bitmaps, blocks = repeated_cells(prints, "digest", prints.count())
    firsts = flag_possible_copies(prints, "digest", bitmaps, blocks).where("__copies")
    firsts = firsts.groupBy(F.col("digest").alias("__digest")).agg(F.min("id").alias("__first"))
    flagged = flag_possible_copies(docs.withColumn("__digest", text_digest(text_col)), "__digest", bitmaps, blocks)
    several = flagged.where("__copies").join(firsts, "__digest")
    several = several.where(F.col(id_col).eqNullSafe(F.col("__first"))).dropDuplicates(["__digest"])
    return flagged.where("not __copies").select(*docs.columns).unionByName(several.select(*docs.columns))


def copy_groups(spark, tables_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays, the size of its group and the digest of its text."""
    return group_copies(read_table(spark, tables_dir, "documents"))
