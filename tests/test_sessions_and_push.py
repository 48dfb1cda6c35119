"""Sessionization and push attribution on hand-built events."""

import random
from collections import Counter

from pyspark.sql import functions as F

from martlet.operators import push as P
from martlet.operators import sessions as S
from tests.builders import event, events_df, micros, params
from tests.compare import spark_rows

MIN = 60_000_000


def starts(spark, rows, **kw):
    df = S.flag_session_starts(events_df(spark, rows), **kw)
    return {r.event_timestamp: r.start_session for r in df.collect()}


def test_gap_of_thirty_minutes_and_59_seconds_continues_a_session(spark):
    t0 = micros(2024, 4, 1, 10, 0, 0)
    t1 = t0 + 30 * MIN
    t2 = t1 + 30 * MIN + 59_000_000
    t3 = t2 + 31 * MIN
    got = starts(spark, [event(t, "view_ad") for t in (t0, t1, t2, t3)])
    assert got == {t0: 1, t1: 0, t2: 0, t3: 1}


def test_equal_instants_share_a_session_and_repeats_are_counted(spark):
    t0 = micros(2024, 4, 1, 10, 0, 0)
    t1 = t0 + 2 * 3600 * 1_000_000
    rows = [event(t0, "a"), event(t1, "b"), event(t1, "c"), event(t1, "c")]
    df = S.flag_session_starts(events_df(spark, rows)).where(F.col("event_timestamp") == t1)
    (row,) = df.collect()
    assert (row.n_rows, row.start_session) == (3, 1)


def test_session_id_splits_at_local_midnight_but_keeps_the_counter(spark):
    # 23:55 and 00:05 in Almaty (UTC+5 in 2024-04): 18:55 and 19:05 UTC.
    t_open = micros(2024, 4, 1, 18, 55, 0)
    t_view = micros(2024, 4, 1, 19, 5, 0)
    rows = [event(t_open, "deeplink", plist=params(after_push="1")), event(t_view, "view_ad")]
    s = S.sessionize_events(events_df(spark, rows), "Asia/Almaty").orderBy("event_timestamp").collect()
    assert [r.session_n for r in s] == [1, 1]
    assert s[0].session_id == "2024-04-01-d1-1" and s[1].session_id == "2024-04-02-d1-1"
    opens, actions = P.select_push_opens(S.sessionize_events(events_df(spark, rows))), None
    actions = P.classify_actions(S.sessionize_events(events_df(spark, rows)))
    assert P.push_action_pairs(actions, opens).count() == 0


def test_bucket_size_does_not_change_sessions(spark):
    rng = random.Random(7)
    base = micros(2024, 4, 1, 0, 0, 0)
    rows = []
    for d in ("hot", "d2", "d3"):
        t = base
        for _ in range(300 if d == "hot" else 40):
            t += rng.choice([0, 1, 5, 29, 30, 31, 32, 90]) * MIN + rng.choice([0, 59_000_000])
            rows.append(event(t, "view_ad", user=d))
    df = events_df(spark, rows)
    ref = S.session_instants(df, bucket_minutes=10**7).collect()
    for b in (1, 7, 60):
        assert sorted(S.session_instants(df, bucket_minutes=b).collect()) == sorted(ref)


def _opens_actions(spark, rows):
    sessionized = S.sessionize_events(events_df(spark, rows))
    return P.select_push_opens(sessionized), P.classify_actions(sessionized)


def test_every_earlier_open_gets_credit_and_equal_instants_do_not_pair(spark):
    t = micros(2024, 4, 1, 10, 0, 0)
    tags = dict(after_push="1", utm_source="s", utm_medium="m", utm_campaign="c")
    rows = [
        event(t, "deeplink", plist=params(**tags)),
        event(t + MIN, "deeplink", plist=params(**tags)),
        event(t + 2 * MIN, "view_ad"),
        event(t + 2 * MIN, "deeplink", plist=params(**tags)),
    ]
    opens, actions = _opens_actions(spark, rows)
    (row,) = P.count_users_and_hits(actions, opens).collect()
    assert (row.action, row.users, row.hits, row.push_service) == ("view_ad", 1, 2, "AppMetrica")


def test_phone_and_advert_message_also_count_as_contact(spark):
    t = micros(2024, 4, 1, 10, 0, 0)
    rows = [
        event(t, "deeplink", plist=params(after_push="0", link="exampleapp://x")),
        event(t + MIN, "phone_show"),
        event(t + 2 * MIN, "message_send", plist=params(message_source="advert")),
        event(t + 3 * MIN, "message_send", plist=params(message_source="chat")),
    ]
    opens, actions = _opens_actions(spark, rows)
    got = {r.action: r.hits for r in P.count_users_and_hits(actions, opens).collect()}
    assert got == {"phone": 1, "message": 1, "contact": 2}


def test_pair_free_counts_equal_counts_of_listed_pairs(spark):
    rng = random.Random(3)
    base = micros(2024, 4, 1, 6, 0, 0)
    rows = []
    for d in range(6):
        t = base
        for _ in range(120):
            t += rng.choice([0, 1, 2, 10, 45]) * MIN
            if rng.random() < 0.3:
                tags = dict(after_push=rng.choice(["1", "0", None]), link=rng.choice(["exampleapp:a", "https://x"]),
                            utm_campaign=rng.choice(["c1", "c2", None]))
                rows.append(event(t, "deeplink", user=f"u{d}", plist=params(**tags)))
            else:
                name = rng.choice(["view_ad", "phone_show", "message_send", "new_advert_success", "screen_view"])
                rows.append(event(t, name, user=f"u{d}", plist=params(message_source=rng.choice(["advert", "chat"]))))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    opens, actions = _opens_actions(spark, rows)
    keys = ["action", *P.KEYS]
    brute = P.push_action_pairs(actions, opens).groupBy(*keys).agg(
        F.count_distinct("user_pseudo_id").alias("users"), F.count(F.lit(1)).alias("hits")
    )
    fast = P.count_users_and_hits(actions, opens, bucket_minutes=15)
    assert Counter(fast.select(*keys, "users", "hits").collect()) == Counter(brute.select(*keys, "users", "hits").collect())


def _counts(spark, rows):
    schema = "action STRING, platform STRING, push_service STRING, local_date DATE, utm_source STRING, utm_medium STRING, utm_campaign STRING, users BIGINT, hits BIGINT"
    return spark.createDataFrame(rows, schema)


def test_chained_merge_splits_a_key_missing_from_a_middle_slice(spark):
    import datetime as dt

    d = dt.date(2024, 4, 1)
    key = ("IOS", "AppMetrica", d, "s", "m", "c")
    counts = _counts(spark, [("phone", *key, 1, 1), ("view_ad", *key, 1, 2), ("contact", *key, 1, 3)])
    chained = P.merge_chained(counts).collect()
    assert len(chained) == 2
    assert len(P.merge_keyed(counts).collect()) == 1
    as_sets = {(r.phone_hits, r.view_ad_hits, r.contact_hits) for r in chained}
    assert as_sets == {(1, None, None), (None, 2, 3)}


def test_chained_merge_gives_one_row_per_slice_for_a_key_with_null(spark):
    import datetime as dt

    key = ("IOS", "AppMetrica", dt.date(2024, 4, 1), "s", "m", None)
    counts = _counts(spark, [(a, *key, 1, 1) for a in P.ACTIONS])
    assert P.merge_chained(counts).count() == 5
    assert P.merge_keyed(counts).count() == 1


def test_filter_app_traffic_drops_web_debug_staging_and_null_versions(spark):
    t = micros(2024, 4, 1, 10, 0, 0)
    rows = [
        event(t, "a"),
        event(t, "b", platform="WEB"),
        event(t, "c", app=("com.example.classifieds", "5.1.0-debug")),
        event(t, "d", app=("com.example.classifieds.staging", "5.1.0")),
        event(t, "e", app=("com.example.classifieds.lite", None)),
        event(t, "f", app=None),
        event(t, "g", platform="IOS", app=("com.example.classifieds.lite", "1")),
    ]
    got = sorted(r.event_name for r in S.filter_app_traffic(events_df(spark, rows)).collect())
    assert got == ["a", "g"]


def test_first_parameter_wins_and_missing_keys_are_null(spark):
    t = micros(2024, 4, 1, 10, 0, 0)
    plist = params(link="first") + params(link="second") + [
        {"key": "order_id", "value": {"string_value": None, "int_value": 5, "double_value": None}}
    ]
    (row,) = S.extract_event_params(events_df(spark, [event(t, "deeplink", plist=plist)])).collect()
    assert (row.link, row.order_id, row.utm_source) == ("first", None, None)


def test_session_length_bands_cut_at_whole_minutes(spark):
    t = micros(2024, 4, 1, 6, 0, 0)
    rows = [
        event(t, "a", user="short"),
        event(t + 29 * MIN, "b", user="short"),
        event(t + 58 * MIN, "c", user="short"),
        event(t + 59 * MIN + 59_000_000, "d", user="short"),
        event(t, "a", user="long"),
        event(t + 30 * MIN, "b", user="long"),
        event(t + 60 * MIN, "c", user="long"),
        event(t, "a", user="single"),
    ]
    df = events_df(spark, rows)
    instants = S.session_instants(df.select("user_pseudo_id", "event_timestamp"))
    platforms = df.groupBy("user_pseudo_id", "event_timestamp", "platform").agg(F.count(F.lit(1)).alias("n"))
    got = {r.length_band: (r.sessions, r.events) for r in S.session_length_distribution(instants, "Asia/Almaty", platforms).collect()}
    assert got == {"30-59m": (1, 4), "60m+": (1, 3), "0m": (1, 1)}


def test_counts_equal_the_listed_pairs_when_every_open_has_its_own_campaign(spark):
    rng = random.Random(4)
    start, names = micros(2024, 5, 1, 8, 0, 0), ("phone_show", "view_ad", "new_advert_success")
    events = []
    for n in range(120):
        ts, user = start + rng.randrange(90) * 60_000_000, f"d{n % 3}"
        opened = n % 2 and event(ts, "deeplink", user=user, plist=params(after_push="1", utm_campaign=f"c{n}"))
        events.append(opened or event(ts, rng.choice(names), user=user, platform=rng.choice(("IOS", "ANDROID"))))
    sessions = S.sessionize_events(events_df(spark, events), "Asia/Almaty")
    actions, opens = P.classify_actions(sessions), P.select_push_opens(sessions)
    keys = ["action", *P.KEYS]
    listed = P.push_action_pairs(actions, opens).groupBy(*keys).agg(F.count_distinct("user_pseudo_id").alias("users"), F.count("*").alias("hits"))
    counted = P.count_users_and_hits(actions, opens, bucket_minutes=10)
    assert spark_rows(counted.select(*keys, "users", "hits")) == spark_rows(listed) and listed.count() > 100
