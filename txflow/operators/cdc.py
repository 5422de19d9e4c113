"""Change data capture of the bank database.

Change topics carry a JSON envelope ``{before, after, source, op, ts_ms}`` per
row change; a delete is followed by a tombstone, a record with the same key
and a null value.  Row times (``ts``) travel as epoch microseconds.

The order of one row's events is the source log sequence number (``lsn``):
``source.ts_ms`` ties within a database transaction, and a connector restart
re-sends a run of events at new offsets with the same ``lsn``.  Rebuilding a
table keeps, per id, the event with the greatest ``lsn`` - one partial
aggregate, so no per-id sort is needed and copies change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txflow.functions.timefmt import ntz_from_micros
from txflow.operators.ordered import global_number, running_max_before, with_next, with_previous

TRANSACTIONS_TOPIC = "corebank.public.transactions"
LIMITS_TOPIC = "corebank.public.account_limits"

TRANSACTION_ROW = "id bigint, account int, amount double, ts bigint"
LIMIT_ROW = "id bigint, account bigint, daily_limit double, updated_at bigint"
SOURCE = "ts_ms bigint, lsn bigint, txId bigint, schema string, table string"


def envelope_schema(row_ddl: str) -> T.StructType:
    return T.StructType.fromDDL(
        f"before struct<{row_ddl}>, after struct<{row_ddl}>, source struct<{SOURCE}>, op string, ts_ms bigint")


def _typed_image(image, micros_fields: tuple[str, ...], row_ddl: str):
    """Row image with epoch-microsecond fields read as timestamps without zone."""
    fields = [f.name for f in T.StructType.fromDDL(row_ddl).fields]
    return F.when(image.isNotNull(), F.struct(*[
        (ntz_from_micros(image[n]) if n in micros_fields else image[n]).alias(n) for n in fields]))


def parse_changes(changes: DataFrame, topic: str = TRANSACTIONS_TOPIC, row_ddl: str = TRANSACTION_ROW,
                  micros_fields: tuple[str, ...] = ("ts",), keep_tombstones: bool = False) -> DataFrame:
    """Typed change events of one topic: partition, offset, key_id, op, before,
    after, source_ts_ms, lsn, tx_id, ts_ms (and tombstones when asked)."""
    env = F.from_json(F.col("value").cast("string"), envelope_schema(row_ddl))
    rows = changes.where(F.col("topic") == topic)
    if not keep_tombstones:
        rows = rows.where(F.col("value").isNotNull())
    e = rows.select("topic", "partition", "offset", "timestamp",
                    F.get_json_object(F.col("key").cast("string"), "$.id").try_cast("long").alias("key_id"),
                    F.col("value").isNull().alias("tombstone"), env.alias("e"))
    return e.select(
        "topic", "partition", "offset", "timestamp", "key_id", "tombstone",
        F.col("e.op").alias("op"),
        _typed_image(F.col("e.before"), micros_fields, row_ddl).alias("before"),
        _typed_image(F.col("e.after"), micros_fields, row_ddl).alias("after"),
        F.col("e.source.ts_ms").alias("source_ts_ms"), F.col("e.source.lsn").alias("lsn"),
        F.col("e.source.txId").alias("tx_id"), F.col("e.ts_ms").alias("ts_ms"))


def cdc_parse(changes: DataFrame) -> DataFrame:
    """Typed create, update and delete events of the transactions topic."""
    return parse_changes(changes).select("partition", "offset", "op", "before", "after", "source_ts_ms",
                                         "lsn", "tx_id", "ts_ms")


def cdc_route(changes: DataFrame, include=("public.transactions",), prefix: str = "corebank") -> DataFrame:
    """Keep records of listed tables and name their topic '<prefix>.<schema>.<table>'."""
    src = F.from_json(F.col("value").cast("string"), f"source struct<{SOURCE}>")
    table = F.when(F.col("value").isNull(), F.regexp_extract("topic", r"^[^.]*\.(.*)$", 1)).otherwise(
        F.concat_ws(".", src["source"]["schema"], src["source"]["table"]))
    return (changes.select(F.col("topic").alias("source_topic"), "partition", "offset", table.alias("table"))
            .where(F.col("table").isin(list(include)))
            .withColumn("topic", F.concat(F.lit(prefix + "."), F.col("table"))))


def _flat(image, op, source_ts_ms):
    return [image["id"].alias("id"), image["account"].alias("account"), image["amount"].alias("amount"),
            image["ts"].alias("ts"), op.alias("__op"), source_ts_ms.alias("__source_ts_ms")]


def cdc_unwrap(changes: DataFrame) -> DataFrame:
    """Create and update events flattened to their new row, plus op and source time."""
    ev = parse_changes(changes).where(F.col("op").isin("c", "u"))
    return ev.select("partition", "offset", *_flat(F.col("after"), F.col("op"), F.col("source_ts_ms")))


def cdc_rewrite_deletes(changes: DataFrame) -> DataFrame:
    """Every event flattened; deletes keep their old row and are marked deleted."""
    ev = parse_changes(changes)
    is_del = F.col("op") == "d"
    image = F.when(is_del, F.col("before")).otherwise(F.col("after"))
    return ev.select("partition", "offset", *_flat(image, F.col("op"), F.col("source_ts_ms")),
                     F.when(is_del, F.lit("true")).otherwise(F.lit("false")).alias("__deleted"))


def cdc_tombstones(changes: DataFrame, drop: bool = False) -> DataFrame:
    """Null-valued records after deletes, each linked to the delete it follows."""
    env = F.from_json(F.col("value").cast("string"), "op string, before struct<id bigint>")
    key_id = F.get_json_object(F.col("key").cast("string"), "$.id").try_cast("long")
    marks = changes.select("topic", "partition", "offset", F.col("value").isNull().alias("_tomb"),
                           F.coalesce(key_id, env["before"]["id"]).alias("id"),
                           (env["op"] == "d").alias("_del"))
    marks = marks.where(F.col("_tomb") | F.col("_del"))
    deletes = marks.withColumn("_at", F.when(F.col("_del"), F.col("offset")))
    out = (running_max_before(deletes, "_at", "delete_offset", group=("topic", "partition", "id"))
           .where("_tomb").select("topic", "partition", "offset", "id", "delete_offset"))
    return out.limit(0) if drop else out


def cdc_snapshot(table: DataFrame) -> DataFrame:
    """Existing rows as snapshot read events."""
    return table.select("id", "account", "amount", "ts", F.lit("r").alias("__op"), F.lit("false").alias("__deleted"))


def latest_images(events: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Per id, the image of the event with the greatest lsn; deleted ids removed.

    ``events`` has ``id, op, lsn, image``; ``base`` rows (``id, image``) act as
    events older than any change.  Rows equal in (id, lsn) are copies.
    """
    ev = events.select("id", "op", "lsn", "image")
    if base is not None:
        ev = base.select("id", F.lit("r").alias("op"), F.lit(None).cast("long").alias("lsn"), "image").unionByName(ev)
    order = F.struct(F.col("lsn").isNotNull(), F.col("lsn"))
    latest = ev.groupBy("id").agg(F.max_by(F.struct("op", "image"), order).alias("_l"))
    return latest.where(F.col("_l.op") != "d").select("id", "_l.image")


def transaction_events(changes: DataFrame, as_of=None) -> DataFrame:
    ev = parse_changes(changes)
    if as_of is not None:
        ev = ev.where(F.col("source_ts_ms") <= F.lit(int(as_of)))
    return ev.select(F.coalesce(F.col("after.id"), F.col("before.id"), F.col("key_id")).alias("id"),
                     "op", "lsn", F.col("after").alias("image"), "source_ts_ms")


def _image_cols(image: str = "image"):
    return [F.col(f"{image}.id").alias("id"), F.col(f"{image}.account").alias("account"),
            F.col(f"{image}.amount").alias("amount"), F.col(f"{image}.ts").alias("ts")]


def cdc_current_state(table: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """The table rebuilt from its snapshot and change events up to ``as_of`` (epoch ms)."""
    base = table.select("id", F.struct("id", "account", "amount", "ts").alias("image"))
    latest = latest_images(transaction_events(changes, as_of), base)
    return latest.select("id", F.col("image.account").alias("account"), F.col("image.amount").alias("amount"),
                         F.col("image.ts").alias("ts"))


def cdc_diff(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Net create, update and delete events turning ``old`` into ``new``.

    Both versions are unioned and grouped once by key (no join), then the two
    images are compared null-safely.
    """
    cols = [c for c in old.columns if c != key]
    tagged = (old.select(key, F.struct(*cols).alias("_o"), F.lit(None).alias("_n"))
              .unionByName(new.select(key, F.lit(None).alias("_o"), F.struct(*cols).alias("_n")),
                           allowMissingColumns=True))
    both = tagged.groupBy(key).agg(F.max("_o").alias("_o"), F.max("_n").alias("_n"))
    op = (F.when(F.col("_o").isNull(), F.lit("c")).when(F.col("_n").isNull(), F.lit("d"))
          .when(~F.col("_o").eqNullSafe(F.col("_n")), F.lit("u")))
    img = F.when(op == "d", F.col("_o")).otherwise(F.col("_n"))
    return (both.withColumn("op", op).where(F.col("op").isNotNull())
            .select(key, "op", *[img[c].alias(c) for c in cols]))


def cdc_audit(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change of each row with old and new values and how long it held.

    Events are numbered globally in (id, lsn) order over balanced ranges and
    each event reads its neighbours from there, so a row changed very often is
    not gathered into one task.
    """
    ev = (transaction_events(changes).dropDuplicates(["id", "lsn"])
          .select("id", "lsn", "op", F.col("image.account").alias("account"),
                  F.col("image.amount").alias("amount"), "source_ts_ms"))
    numbered = global_number(ev, ["id", "lsn"], name="_g")
    both = with_next(with_previous(numbered, "_g", ["id", "account", "amount"]), "_g", ["id", "source_ts_ms"])
    base = table.select(F.col("id").alias("_b_id"), F.col("account").alias("_b_acc"),
                        F.col("amount").alias("_b_amt"))
    first = F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("id"))
    out = both.join(base, both["id"] == base["_b_id"], "left")
    return out.select(
        "id", "lsn", "op", "account", "amount",
        F.when(first, F.col("_b_acc")).otherwise(F.col("_prev_account")).alias("prev_account"),
        F.when(first, F.col("_b_amt")).otherwise(F.col("_prev_amount")).alias("prev_amount"),
        F.timestamp_millis("source_ts_ms").alias("changed_at"),
        F.when(F.col("_next_id") == F.col("id"), F.col("_next_source_ts_ms") - F.col("source_ts_ms")).alias(
            "held_ms"))


def limits_current_state(changes: DataFrame) -> DataFrame:
    """The account limits table rebuilt from its own change topic."""
    ev = parse_changes(changes, LIMITS_TOPIC, LIMIT_ROW, ("updated_at",))
    ev = ev.select(F.coalesce(F.col("after.id"), F.col("before.id"), F.col("key_id")).alias("id"),
                   "op", "lsn", F.col("after").alias("image"))
    latest = latest_images(ev)
    return latest.select("id", F.col("image.account").alias("account"),
                         F.col("image.daily_limit").alias("daily_limit"), F.col("image.updated_at").alias("updated_at"))


def limit_versions(changes: DataFrame) -> DataFrame:
    """Every state of a limits row with the time it was in force: ``account, daily_limit, since, until`` (epoch ms).

    At any time the row is what the event with the greatest lsn up to then made of
    it, so a state ends with the earliest event of a greater lsn, and an event that
    comes after such a one in time never takes effect.  States without a limit are
    left out, as are deleted rows.
    """
    ev = parse_changes(changes, LIMITS_TOPIC, LIMIT_ROW, ("updated_at",)).select(
        F.coalesce(F.col("after.id"), F.col("before.id"), F.col("key_id")).alias("id"), "op",
        F.coalesce("lsn", F.lit(-1)).alias("lsn"), "source_ts_ms", "after").dropDuplicates(["id", "lsn"])
    turned = ev.withColumn("_back", -F.col("lsn")).withColumn("_early", -F.col("source_ts_ms"))
    ends = running_max_before(turned, "_early", "_end", group=("id",), order="_back").withColumn("until", -F.col("_end"))
    live = (F.col("op") != "d") & (F.col("until").isNull() | (F.col("until") > F.col("source_ts_ms")))
    return ends.where(live & F.col("after.daily_limit").isNotNull()).select(
        "after.account", "after.daily_limit", F.col("source_ts_ms").alias("since"), "until")


LAST_MS = 253_402_300_800_000  # the start of the year 10000; times are held between this and its negative
TIME_LEVELS = 48  # blocks of 1, 2, 4, ... ms; those of the last level are long enough to span all times


def lowest_limits(changes: DataFrame) -> DataFrame:
    """The lowest limit among an account's limits rows, from each time it may change: ``account, since, daily_limit``.

    ``daily_limit`` is null while none is in force.  A span of time is cut into a
    few aligned blocks of doubling length, and a moment lies in one block of each
    length, so moments meet the spans over them by equality: the work grows with
    the number of changes, however many rows of an account overlap.
    """
    until = F.least("until", F.lit(LAST_MS))  # a null counts as no end
    spans = (limit_versions(changes).where(F.col("account").isNotNull() & F.col("since").isNotNull())
             .select("account", "daily_limit", F.greatest("since", F.lit(-LAST_MS)).alias("since"), until.alias("until"))
             .where(F.col("since") < F.col("until")))
    level = F.explode(F.sequence(F.lit(0), F.lit(TIME_LEVELS - 1))).alias("level")
    first, end = F.expr("-shiftright(-since, level)"), F.expr("shiftright(until, level)")
    # At each level only a block that no longer one can take in is left over, at either side.
    left = F.when((first < end) & (first % 2 != 0), first)
    right = F.when((first < end) & (end % 2 != 0), end - 1)
    blocks = (spans.select("*", level)
              .select("account", "level", F.explode(F.array_compact(F.array(left, right))).alias("block"), "daily_limit")
              .groupBy("account", "level", "block").agg(F.min("daily_limit").alias("daily_limit")))
    moments = spans.select("account", F.explode(F.array("since", "until")).alias("since")).distinct()
    return (moments.select("*", level).withColumn("block", F.expr("shiftright(since, level)"))
            .join(blocks, ["account", "level", "block"], "left")
            .groupBy("account", "since").agg(F.min("daily_limit").alias("daily_limit")))


def flat_change_stream(table: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The snapshot rows and the flattened change rows of the transactions table.

    Change rows keep tombstones (op and deleted NULL, id from the key);
    repeated positions are kept once, content copies at other offsets stay.
    """
    snap = table.select("id", "account", "amount", "ts", F.lit("r").alias("op"),
                        F.lit(None).cast("long").alias("source_ts_ms"), F.lit("false").alias("deleted"),
                        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"))
    ev = parse_changes(changes.dropDuplicates(["topic", "partition", "offset"]), keep_tombstones=True)
    is_del = F.col("op") == "d"
    image = F.when(is_del, F.col("before")).otherwise(F.col("after"))
    flat = ev.select(
        F.when(F.col("tombstone"), F.col("key_id")).otherwise(image["id"]).alias("id"),
        image["account"].alias("account"), image["amount"].alias("amount"), image["ts"].alias("ts"),
        F.col("op"), F.col("source_ts_ms"),
        F.when(F.col("tombstone"), F.lit(None).cast("string")).when(is_del, F.lit("true")).otherwise(
            F.lit("false")).alias("deleted"),
        "partition", "offset")
    return snap, flat


def replay_copies(rows: DataFrame, group=("topic", "partition")) -> DataFrame:
    """Records whose key and value bytes repeat those of a lower offset in the same group.

    The first offset per (group, key, value) is a partial aggregate, so a
    large group of copies is combined map-side; the join back to the rows is
    an equi-join that adaptive execution splits when one group is hot.
    """
    group = list(group)
    firsts = (rows.groupBy(*group, "key", "value").agg(F.min("offset").alias("first_offset"))
              .select(*[F.col(c).alias(f"_f_{c}") for c in group], F.col("key").alias("_f_key"),
                      F.col("value").alias("_f_value"), "first_offset"))
    cond = [F.col(c) == F.col(f"_f_{c}") for c in group] + [F.col("key").eqNullSafe(F.col("_f_key")),
                                                           F.col("value").eqNullSafe(F.col("_f_value"))]
    j = rows.join(firsts, cond)
    return j.where(F.col("offset") > F.col("first_offset")).select(
        *group, "offset", "first_offset", F.col("timestamp").alias("ts"))


def cdc_replay_copies(changes: DataFrame) -> DataFrame:
    """Change records the connector re-sent: same key and value at a later offset."""
    rows = changes.where(F.col("value").isNotNull()).select("topic", "partition", "offset", "timestamp", "key", "value")
    return replay_copies(rows).select("topic", "partition", "offset", "first_offset")
