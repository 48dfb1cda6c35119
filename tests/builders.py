"""Small hand-built inputs for the edge-case tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from martlet.sources.tables import APP_EVENTS_SCHEMA, SHOP_ORDERS_SCHEMA

UTC = dt.timezone.utc
APP = ("com.example.classifieds", "5.1.0")


def micros(*args) -> int:
    """Epoch microseconds of a UTC datetime given as (year, month, day, hour, minute, second)."""
    return int(dt.datetime(*args, tzinfo=UTC).timestamp() * 1_000_000)


def params(**kv):
    return [{"key": k, "value": {"string_value": v, "int_value": None, "double_value": None}} for k, v in kv.items()]


def event(ts_us, name, user="d1", platform="ANDROID", app=APP, first_touch=None, day=None, plist=None):
    day = day or dt.datetime.fromtimestamp(ts_us / 1e6, UTC).date()
    app_info = None if app is None else {"id": app[0], "version": app[1]}
    return (day, ts_us, name, user, first_touch, platform, app_info, plist or [])


def events_df(spark, rows):
    return spark.createDataFrame(rows, APP_EVENTS_SCHEMA)


def order(oid, user, created, state="delivered", total="10.00", lines="[]", num=None, location=None, promo=None):
    import decimal

    return (
        oid,
        num if num is not None else abs(hash(oid)) % 10_000_000,
        user,
        location,
        state,
        created,
        None if total is None else decimal.Decimal(total),
        promo,
        lines,
    )


def orders_df(spark, rows):
    return spark.createDataFrame(rows, SHOP_ORDERS_SCHEMA)
