"""Coupon-abuse detection on device actions.

Actions fall into 30-second windows that start every 3 seconds at
epoch-aligned instants (start inclusive, end exclusive), so each action lands
in ten windows. A window fires for a device when three or more distinct
accounts took coupons in it and nobody clicked an item. One alert per device
and minute survives: the firing window with the latest end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.operators.graph import connected_components

MIN_ACCOUNTS = 3
COUPON = "coupon"
CLICK = "clickItem"
MAX_TEXT = 2**31 - 1


def action_rows(actions: DataFrame) -> DataFrame:
    """The columns the rule reads. Copies of a receipt may remain; windows drop them."""
    return actions.select("recv_id", "received_at", "mid", "uid", "evid", "itemid")


PANE_SECONDS = 3  # the slide: windows start every 3 seconds
PANES = 10  # a 30-second window spans ten panes


def _window_columns(grouped: DataFrame) -> DataFrame:
    """Output columns from per-window ``uids``, ``item_ids`` and the action set ``_acts``."""
    acts = F.array_sort(F.col("_acts"))
    return grouped.select(
        "mid",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "uids",
        "item_ids",
        F.transform(F.filter(acts, lambda a: a["evid"].isNotNull()), lambda a: a["evid"]).alias("events"),
        F.size(F.filter("_acts", lambda a: a["evid"] == F.lit(CLICK))).cast("bigint").alias("clicks"),
        F.size("_acts").cast("bigint").alias("actions"),
    )


def _aggregate_windows(windowed: DataFrame) -> DataFrame:
    """Window columns from actions already tagged with their window ``w``."""
    coupon = F.col("evid") == F.lit(COUPON)
    grouped = windowed.groupBy("mid", "w").agg(
        F.sort_array(F.collect_set(F.when(coupon, F.col("uid")))).alias("uids"),
        F.sort_array(F.collect_set(F.when(coupon, F.col("itemid")))).alias("item_ids"),
        F.collect_set(F.struct("received_at", "evid", "recv_id")).alias("_acts"),
    )
    return _window_columns(grouped)


def _pane(received_at) -> Column:
    return F.floor(F.unix_micros(received_at) / F.lit(PANE_SECONDS * 1_000_000))


def _pane_window(start: Column) -> Column:
    """The window struct (start, end) of the window that starts at pane ``start``."""
    us = PANE_SECONDS * 1_000_000
    return F.struct(
        F.timestamp_micros(start * F.lit(us)).alias("start"),
        F.timestamp_micros((start + F.lit(PANES)) * F.lit(us)).alias("end"),
    )


def window_ends(received_at: Column) -> tuple[Column, Column]:
    """The first and the last end of the windows that hold an action."""
    pane = _pane(received_at)
    return _pane_window(pane - F.lit(PANES - 1))["end"], _pane_window(pane)["end"]


def minute_of(window_end: Column) -> Column:
    """The epoch minute an alert is filed under."""
    return F.floor(F.unix_millis(window_end) / F.lit(60_000))


def alert_id(mid: Column, minute: Column) -> Column:
    return F.concat_ws("_", mid, minute.cast("string"))


def _window_starts(pane: Column) -> Column:
    """The starts (as pane numbers) of the windows that hold pane ``pane``."""
    return F.explode(F.sequence(pane - F.lit(PANES - 1), pane))


def pane_summaries(actions: DataFrame) -> DataFrame:
    """Per device and 3-second pane: coupon accounts, coupon items and the action set.

    Columns: mid, pane (epoch pane number), u, i, a.
    """
    coupon = F.col("evid") == F.lit(COUPON)
    return actions.groupBy("mid", _pane(F.col("received_at")).alias("pane")).agg(
        F.collect_set(F.when(coupon, F.col("uid"))).alias("u"),
        F.collect_set(F.when(coupon, F.col("itemid"))).alias("i"),
        F.collect_set(F.struct("received_at", "evid", "recv_id")).alias("a"),
    )


def windows_from_panes(panes: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Merge pane summaries into the windows that cover them.

    Each pane lies in the ten windows starting at pane-9..pane. With ``wanted``
    (columns mid, start) only those windows are built.
    """
    spread = panes.select("mid", _window_starts(F.col("pane")).alias("start"), "u", "i", "a")
    if wanted is not None:
        spread = spread.join(wanted, ["mid", "start"], "left_semi")
    grouped = spread.groupBy("mid", "start").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("u")))).alias("uids"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("i")))).alias("item_ids"),
        F.array_distinct(F.flatten(F.collect_list("a"))).alias("_acts"),
    )
    return _window_columns(grouped.withColumn("w", _pane_window(F.col("start"))))


def window_activity(actions: DataFrame) -> DataFrame:
    """Per device and sliding window: coupon accounts and items, ordered actions, clicks, actions.

    Windows are 30 seconds long and start every 3 seconds at epoch-aligned
    instants. Actions are first combined per device and 3-second pane (each
    action lies in exactly one pane), then each pane is merged into the ten
    windows that cover it, so the tenfold fan-out applies to pane summaries,
    not to raw actions. Each window keeps the set of its (time, receipt,
    action) entries, so copies of one receipt count once; clicks and action
    counts are read from that set.
    """
    return windows_from_panes(pane_summaries(actions))


def _count_windows(windowed: DataFrame) -> DataFrame:
    """Accounts, items and clicks per window ``w``, without its list of actions."""
    coupon = F.col("evid") == F.lit(COUPON)
    once = windowed.where(F.col("evid").isin(COUPON, CLICK)).distinct()
    return once.groupBy("mid", "w").agg(
        F.sort_array(F.collect_set(F.when(coupon, F.col("uid")))).alias("uids"),
        F.sort_array(F.collect_set(F.when(coupon, F.col("itemid")))).alias("item_ids"),
        F.count_if(F.col("evid") == F.lit(CLICK)).alias("clicks"),
    ).select("mid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uids", "item_ids", "clicks")


def judged_starts(actions: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Windows with at least ``min_accounts`` coupon accounts: mid, start (pane number) and whether they hold a click.

    Ten windows that start one after another form a span, and a number has a bit for each of them. An action lies in
    windows of two spans at most, so it becomes two rows instead of ten, and no list of accounts is kept.
    """
    coupon = (F.col("evid") == F.lit(COUPON)) & F.col("uid").isNotNull()
    pane = _pane(F.col("received_at"))
    span, place = F.floor(pane / F.lit(PANES)), F.pmod(pane, F.lit(PANES)).cast("int")
    own = F.call_function("shiftleft", F.lit(2), place) - F.lit(1)
    spans = F.array(
        F.struct(span.alias("span"), own.alias("windows")),
        F.struct((span - F.lit(1)).alias("span"), (F.lit(2**PANES - 1) - own).alias("windows")),
    )
    # Rows without an account are the clicks.
    marked = actions.where(coupon | (F.col("evid") == F.lit(CLICK))).select("mid", F.when(coupon, F.col("uid")).alias("uid"), F.inline(spans))
    accounts = marked.where("windows > 0").groupBy("mid", "span", "uid").agg(F.bit_or("windows").alias("windows"))
    within = [F.count_if(F.col("uid").isNotNull() & (F.getbit("windows", F.lit(i)) == 1)).alias(f"n{i}") for i in range(PANES)]
    clicks = F.coalesce(F.bit_or(F.when(F.col("uid").isNull(), F.col("windows"))), F.lit(0)).alias("clicks")
    windows = F.array(*[
        F.struct(
            (F.col("span") * F.lit(PANES) + F.lit(i)).alias("start"), (F.getbit("clicks", F.lit(i)) == 1).alias("clicked"),
            F.col(f"n{i}").alias("accounts"),
        )
        for i in range(PANES)
    ])
    judged = F.filter(windows, lambda w: w["accounts"] >= min_accounts)
    return accounts.groupBy("mid", "span").agg(*within, clicks).select("mid", F.inline(judged)).drop("accounts")


def latest_firing(judged: DataFrame) -> DataFrame:
    """Per device and minute with judged windows: the start of the latest one that fires, null if none does."""
    minute = minute_of(_pane_window(F.col("start"))["end"]).alias("minute")
    return judged.groupBy("mid", minute).agg(F.max(F.when(~F.col("clicked"), F.col("start"))).alias("start"))


def alerts_of(actions: DataFrame, windows: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Alert documents of chosen windows (mid, start); only their own actions are gathered."""
    panes = windows.where(F.col("start").isNotNull()).select(
        "mid", "start", F.explode(F.sequence(F.col("start"), F.col("start") + F.lit(PANES - 1))).alias("pane")
    )
    held = actions.withColumn("pane", _pane(F.col("received_at"))).join(panes, ["mid", "pane"])
    return coupon_alerts(_aggregate_windows(held.withColumn("w", _pane_window(F.col("start")))), min_accounts)


def candidate_actions(actions: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Actions tagged with each window ``w`` that has at least ``min_accounts`` coupon accounts.

    Those are the only windows the alert rule can fire or suppress. The window
    starting at pane s covers panes s..s+9, so an action in pane p lies in the
    windows starting at p-9..p. Only the actions in panes a candidate covers
    are expanded to their windows, so the full tenfold expansion is never built.
    """
    acts = actions.withColumn("pane", _pane(F.col("received_at")))
    candidates = judged_starts(actions, min_accounts).select("mid", "start")
    covered = candidates.select(
        "mid", F.explode(F.sequence(F.col("start"), F.col("start") + F.lit(PANES - 1))).alias("pane")
    ).distinct()
    relevant = acts.join(covered, ["mid", "pane"], "left_semi")
    windowed = relevant.select("*", _window_starts(F.col("pane")).alias("start")).join(
        candidates, ["mid", "start"], "left_semi"
    )
    return windowed.withColumn("w", _pane_window(F.col("start")))


def judged_windows(actions: DataFrame, min_accounts: int = MIN_ACCOUNTS, events: bool = True) -> DataFrame:
    """``window_activity`` restricted to windows with at least ``min_accounts`` coupon accounts.

    Without ``events`` no window holds its actions, only what the rule judges.
    """
    windowed = candidate_actions(actions, min_accounts)
    return _aggregate_windows(windowed) if events else _count_windows(windowed)


def alert_minute_history(actions: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Per device and minute: windows whose alert fired, and how many of them a later click cancelled.

    An alert fires when the window's ``min_accounts``-th account takes its first
    coupon, unless somebody has clicked an item by then.
    """
    at = F.col("received_at")
    accounts = candidate_actions(actions, min_accounts).groupBy("mid", "w", "uid").agg(
        F.min(F.when(F.col("uid").isNotNull() & (F.col("evid") == F.lit(COUPON)), at)).alias("coupon"),
        F.min(F.when(F.col("evid") == F.lit(CLICK), at)).alias("click"),
    )
    windows = accounts.groupBy("mid", "w").agg(
        F.sort_array(F.collect_list("coupon"))[min_accounts - 1].alias("fires"), F.min("click").alias("click")
    )
    fired = windows.where(F.col("click").isNull() | (F.col("click") > F.col("fires")))
    return fired.groupBy("mid", minute_of(F.col("w.end")).alias("minute")).agg(
        F.count(F.lit(1)).alias("fired"), F.count("click").alias("cancelled")
    )


def firing(min_accounts: int = MIN_ACCOUNTS):
    return (F.size("uids") >= min_accounts) & (F.col("clicks") == 0)


def coupon_alert_windows(activity: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Windows that fire, before one-per-minute throttling."""
    return activity.where(firing(min_accounts)).select(
        "mid", "window_start", "window_end", "uids", "item_ids",
        F.size("uids").cast("bigint").alias("accounts"),
    )


def suppressed_alert_windows(activity: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Windows with enough coupon accounts that an item click kept from firing."""
    return activity.where((F.size("uids") >= min_accounts) & (F.col("clicks") > 0)).select(
        "mid", "window_start", "window_end",
        F.size("uids").cast("bigint").alias("accounts"), "clicks",
    )


def throttle_alerts(windows: DataFrame) -> DataFrame:
    """One alert per device and minute of window end: the latest firing window wins.

    ``_id`` is ``<mid>_<minute>`` with minute = end epoch ms div 60000; ``ts`` is
    the window end in epoch ms.
    """
    keyed = windows.withColumn("minute", minute_of(F.col("window_end")))
    best = keyed.groupBy("mid", "minute").agg(
        F.max(F.struct("window_end", "uids", "item_ids", "events")).alias("_a")
    )
    return best.select(
        alert_id(F.col("mid"), F.col("minute")).alias("_id"),
        "mid",
        F.col("_a.uids").alias("uids"),
        F.col("_a.item_ids").alias("item_ids"),
        F.col("_a.events").alias("events"),
        F.unix_millis("_a.window_end").alias("ts"),
    )


def coupon_alerts(activity: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Alert documents: firing windows throttled to one per device per minute."""
    return throttle_alerts(activity.where(firing(min_accounts)))


def account_device_clusters(logs: DataFrame) -> DataFrame:
    """Connected components of accounts linked through shared devices.

    Works on the bipartite account-device edge list, so no account pairs are
    ever built. A cluster is named by its smallest account id (text order).
    """
    # The prefixes keep accounts and devices apart and sort every account before any device.
    edges = logs.where(F.col("uid").isNotNull()).select(
        F.concat(F.lit("a"), F.col("uid")).alias("a"), F.concat(F.lit("d"), F.col("mid")).alias("b")
    )
    nodes = connected_components(edges)
    is_account = F.col("node").startswith("a")
    sizes = nodes.groupBy("component").agg(
        F.count_if(is_account).alias("cluster_size"), F.count_if(~is_account).alias("devices")
    )
    return nodes.where(is_account).join(sizes, "component").select(
        F.substring("node", 2, MAX_TEXT).alias("uid"),
        F.substring("component", 2, MAX_TEXT).alias("cluster_id"),
        "cluster_size",
        "devices",
    )
