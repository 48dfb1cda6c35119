"""Edge cases of the attribution, RFM and funnel operators on hand-built rows.

All names, phones and ids below are made up for the tests.
"""

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from martlet.operators import acquisition as A
from martlet.operators import funnel as U

USERS_SCHEMA = "_id STRING, created_at TIMESTAMP, phone STRING, email STRING, first_name STRING, last_name STRING"
FORMS_SCHEMA = "contact STRING, promoter STRING, your_area STRING, your_squad STRING, timestamp TIMESTAMP_NTZ"


def test_band_match_includes_exactly_24_hours_and_keeps_unmatched_users(spark):
    # Signup 2024-05-10 12:00 UTC is 16:00 wall clock in Dubai.
    users = spark.createDataFrame(
        [
            ("u1", dt.datetime(2024, 5, 10, 12, 0), "+999501112233", None, None, None),
            ("u2", dt.datetime(2024, 5, 10, 12, 0), "0502224455", None, None, None),
            ("u3", dt.datetime(2024, 5, 10, 12, 0), None, None, None, None),
        ],
        USERS_SCHEMA,
    )
    forms = spark.createDataFrame(
        [
            ("501112233", "PR-1", "A", "S", dt.datetime(2024, 5, 9, 16, 0)),
            ("502224455", "PR-2", "B", "T", dt.datetime(2024, 5, 9, 15, 59, 59)),
        ],
        FORMS_SCHEMA,
    )
    firsts = A.first_promo_forms(A.collapse_forms(A.form_contact_keys(forms)))
    got = {r.user_id: r.promoter for r in A.match_forms_to_users(users, firsts).collect()}
    assert got == {"u1": "PR-1", "u2": None, "u3": None}


def test_first_installs_keep_ties_and_treat_null_ids_as_one_customer(spark):
    t0, t1 = dt.datetime(2024, 4, 1, 10), dt.datetime(2024, 4, 2, 10)
    rows = [
        ("c1", t0, "net_a", "ch", "camp"),
        ("c1", t0, "net_b", "ch", "camp"),
        ("c1", t1, "net_c", "ch", "camp"),
        (None, t1, "net_d", None, None),
        (None, t0, "net_e", None, None),
    ]
    installs = spark.createDataFrame(rows, "customer_id STRING, install_time TIMESTAMP, media_source STRING, channel STRING, campaign STRING")
    got = sorted((r.customer_id or "", r.media_source) for r in A.first_installs(installs).collect())
    assert got == [("", "net_e"), ("c1", "net_a"), ("c1", "net_b")]


def test_funnel_rates_show_zero_welcome_counts_as_null_and_skip_zero_denominators(spark):
    counts = spark.createDataFrame(
        [(dt.date(2024, 6, 7), 0, 0, 0, 0, 10, 5, 0, 0)],
        "week DATE, " + ", ".join(f"{c} BIGINT" for c in U.STEP_COLUMNS),
    )
    (row,) = U.funnel_rates(counts).collect()
    assert row.welcome_offer_show is None and row.first_purchase_wp_delivered is None
    assert row.main_to_add_cart == 50.0
    assert row.wp_offer_to_click is None and row.part_failed_delivered is None
    assert row.add_cart_to_purchase == 0.0
