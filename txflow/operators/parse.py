"""The three transaction parsers and their by-products.

Three consumers read the same topic with different policies:

* ``parse_transactions`` - the statistics consumer: absent fields take
  defaults (type ``unknown``, amount 0, transaction id ``N/A``); a payload that
  is not an object, a non-integer account or a non-numeric amount rejects.
* ``parse_activity`` - the activity detector: lenient, numeric strings pass,
  only the absolute amount is kept.
* ``parse_account_amount`` - the balance job: integer account and numeric
  amount are both required; the payload account becomes the new key.

Each works on log rows (Kafka columns) and keeps the log position and time.
The payload is parsed once, each field is extracted once, and the policy is
written over those columns; all of it is a narrow projection that serves batch
and streaming inputs alike.  Duplicated positions are removed after the
projection, which shuffles only the few parsed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.functions.payload import Fields as X
from txflow.functions.payload import is_finite_number, with_fields
from txflow.functions.timefmt import iso_text_to_instant
from txflow.sources.log import POSITION, records

_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TRANSACTION_FIELDS = ["account", "amount", "type", "transaction_id"]


def payload_fields(log: DataFrame, names, keep=(*POSITION, "timestamp")) -> DataFrame:
    """Log rows with the payload's fields extracted once each (see ``with_fields``)."""
    return with_fields(log, F.col("value").cast("string"), names, keep)


def _account_ok() -> Column:
    return X.null_or_absent("account") | X.int32("account").isNotNull()


def transaction_policy(fields: DataFrame, keep) -> DataFrame:
    """The statistics consumer's columns over ``payload_fields(..., TRANSACTION_FIELDS)``.

    The rejection reason is computed once and the outputs are derived from it
    in a second projection.
    """
    keep = list(keep)
    amt_t = X.t("amount")
    amount_ok = amt_t.isNull() | is_finite_number(amt_t)
    reason = (F.when(~X.obj(), F.lit("value is not a JSON object"))
              .when(~_account_ok(), F.lit("account is not a 32-bit JSON integer"))
              .when(~amount_ok, F.when(amt_t == "VOID", F.lit("amount is null"))
                    .when(X.non_finite("amount"), F.lit("amount is not finite"))
                    .otherwise(F.concat(F.lit("amount is not a number: "), F.lower(amt_t)))))
    staged = fields.select(
        *keep, reason.alias("reject_reason"), X.int32("account").alias("_account"),
        F.when(amt_t.isNull(), F.lit(0.0)).otherwise(X.double("amount")).alias("_amount"),
        F.when(X.null_or_absent("type"), F.lit("unknown")).otherwise(X.get("type", "string")).alias("_type"),
        F.when(X.absent("transaction_id"), F.lit("N/A")).otherwise(X.get("transaction_id", "string")).alias("_tid"))
    ok = F.col("reject_reason").isNull()
    return staged.select(*keep, F.when(ok, F.col("_account")).alias("account"),
                         F.when(ok, F.col("_amount")).alias("amount"), F.when(ok, F.col("_type")).alias("type"),
                         F.when(ok, F.col("_tid")).alias("transaction_id"), ok.alias("accepted"), "reject_reason")


def _parsed_transactions(log: DataFrame, keep) -> DataFrame:
    rows = payload_fields(log, TRANSACTION_FIELDS, keep).withColumnRenamed("timestamp", "ts")
    return transaction_policy(rows, ["ts" if c == "timestamp" else c for c in keep])


def with_transactions(log: DataFrame) -> DataFrame:
    """Log rows with the columns of ``parse_transactions`` beside their key and value; copies are not removed."""
    return _parsed_transactions(log, (*POSITION, "timestamp", "key", "value"))


def parse_transactions(log: DataFrame) -> DataFrame:
    """One row per record: typed transaction or a rejection with its reason."""
    return records(_parsed_transactions(log, (*POSITION, "timestamp"))).drop("topic")


def accepted_transactions(log: DataFrame) -> DataFrame:
    """Accepted rows of ``parse_transactions``."""
    return parse_transactions(log).where("accepted").drop("accepted", "reject_reason")


def dead_letters(log: DataFrame) -> DataFrame:
    """Records ``parse_transactions`` rejects, as stored, with the reason."""
    rows = _parsed_transactions(log, (*POSITION, "timestamp", "key", "value"))
    out = (rows.where(~F.col("accepted"))
           .select(*POSITION, "ts", F.col("key").cast("string").alias("key"),
                   F.col("value").cast("string").alias("value"), F.col("reject_reason").alias("reason")))
    return records(out).drop("topic")


# Numbers sent as text that can be repaired: digits, a minus before them, and for amounts a point within them.
TEXT_NUMBERS = {"account": r"-?[0-9]+", "amount": r"-?[0-9]+(?:\.[0-9]+)?"}
_ZEROS = r"^(-?)0+(?=[0-9])"  # JSON numbers have no leading zeros


def untexted_numbers(value: Column) -> Column:
    """A JSON object's text with an account and amount sent as text turned into numbers.

    All else stays as written.  Only where a field's name occurs again in a nested
    object, or its digits are escaped, is the object written anew.
    """
    payload = F.try_parse_json(value)
    for name, digits in TEXT_NUMBERS.items():
        number = F.try_variant_get(payload, f"$.{name}", "string")
        fits = (F.schema_of_variant(F.variant_get(payload, f"$.{name}", "variant")) == "STRING") & number.rlike(f"^{digits}\\z")
        clean = F.regexp_replace(number, _ZEROS, "$1")
        plain = rf'("{name}"\s*:\s*)"{digits}"'
        once = (F.regexp_count(value, F.lit(rf'"{name}"\s*:')) == 1) & value.rlike(plain)
        anew = F.to_json(F.transform_values(F.from_json(value, "map<string,variant>"),
                                            lambda k, v: F.when(k == name, F.try_parse_json(clean)).otherwise(v)))
        value = F.when(fits & once, F.regexp_replace(value, F.lit(plain), F.concat(F.lit("$1"), clean))).when(
            fits, anew).otherwise(value)
    return value


def repair_dead_letters(log: DataFrame) -> DataFrame:
    """Each dead letter once, its numbers sent as text repaired and the record judged again.

    Log columns (the value repaired where that made it acceptable), ``repaired``,
    ``reason`` of the first rejection, and ``account``, ``amount``, ``type``.
    """
    dead = records(with_transactions(log).where(~F.col("accepted")))
    again = with_transactions(dead.select(
        *POSITION, F.col("ts").alias("timestamp"), F.struct("key", "value", "reject_reason").alias("key"),
        untexted_numbers(F.col("value").cast("string")).cast("binary").alias("value")))
    ok = F.col("accepted")
    return again.select(F.col("key.key").alias("key"), F.when(ok, F.col("value")).otherwise(F.col("key.value")).alias("value"),
                        *POSITION, F.col("ts").alias("timestamp"), ok.alias("repaired"),
                        F.col("key.reject_reason").alias("reason"), "account", "amount", "type")


def activity_policy(fields: DataFrame, keep) -> DataFrame:
    """The activity detector's ``_keep``, ``account`` and ``activity`` over
    ``payload_fields(..., ['account', 'amount'])``."""
    keep = list(keep)
    amt_t = X.t("amount")
    amt_text = X.get("amount", "string")
    numeric_text = (amt_t == "STRING") & amt_text.rlike(_PLAIN_DECIMAL)
    amount = (F.when(amt_t.isNull(), F.lit(0.0))
              .when(is_finite_number(amt_t), X.double("amount"))
              .when(numeric_text, amt_text.try_cast("double")))
    staged = fields.select(*keep, (X.obj() & _account_ok()).alias("_ok"), X.int32("account").alias("account"),
                           amount.alias("_amount"))
    return staged.select(*keep, (F.col("_ok") & F.col("_amount").isNotNull()).alias("_keep"), "account",
                         F.abs("_amount").alias("activity"))


def account_amount_policy(fields: DataFrame, keep) -> DataFrame:
    """The balance job's ``_keep``, ``account`` and ``amount`` over
    ``payload_fields(..., ['account', 'amount'])``."""
    keep = list(keep)
    staged = fields.select(*keep, X.obj().alias("_obj"), X.int32("account").alias("account"),
                           is_finite_number(X.t("amount")).alias("_num"), X.double("amount").alias("amount"))
    return staged.select(*keep, (F.col("_obj") & F.col("account").isNotNull() & F.col("_num")).alias("_keep"),
                         "account", "amount")


def kept_positions(log: DataFrame, policy, extra=()) -> DataFrame:
    """Every record once with ``ts``, the policy's ``_keep`` flag and parsed columns."""
    keep = [*POSITION, "timestamp", *extra]
    rows = payload_fields(log, ["account", "amount"], keep).withColumnRenamed("timestamp", "ts")
    return records(policy(rows, ["ts" if c == "timestamp" else c for c in keep]))


def parse_activity(log: DataFrame) -> DataFrame:
    """Account and absolute amount of every record the lenient parser keeps."""
    return kept_positions(log, activity_policy).where("_keep").drop("_keep", "topic")


def parse_account_amount(log: DataFrame) -> DataFrame:
    """Records with an integer account and a numeric amount, re-keyed by account."""
    out = kept_positions(log, account_amount_policy).where("_keep")
    return out.select("partition", "offset", "ts", F.col("account").cast("string").alias("key"),
                      "account", "amount")


END_OF_TIME_MS = 253_402_300_800_000  # the start of the year 10000


def payload_time() -> Column:
    """The payload's ``timestamp`` field as an instant, over ``payload_fields(..., ['timestamp'])``.

    ISO text without zone is UTC; ISO text may end in 'Z'; digits alone (as a
    JSON string or integer) are epoch seconds below 100,000,000,000 and epoch
    milliseconds from there on.  Anything else, and times after the year 9999, are null.
    """
    t = X.t("timestamp")
    s = X.get("timestamp", "string")
    digits = F.when(t.isin("BIGINT", "STRING") & s.rlike(r"^[0-9]+$"), s)
    n = digits.try_cast("long")
    n = F.when(n < F.lit(END_OF_TIME_MS), n)
    from_digits = F.when(n < F.lit(100_000_000_000), F.timestamp_seconds(n)).otherwise(F.timestamp_millis(n))
    iso = F.when((t == "STRING") & s.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), iso_text_to_instant(s))
    return F.when(X.obj(), F.coalesce(F.when(n.isNotNull(), from_digits), iso))


def payload_times(log: DataFrame) -> DataFrame:
    """Each record's log time ``ts``, its payload time as one UTC timestamp, and the producer's skew."""
    rows = payload_fields(log, ["timestamp"])
    out = records(rows.select(*POSITION, F.col("timestamp").alias("ts"), payload_time().alias("payload_ts")))
    skew = ((F.unix_micros("ts") - F.unix_micros("payload_ts")) / 1000).cast("long")
    return out.select(*POSITION, "ts", "payload_ts", skew.alias("skew_ms"))


def normalize_time(log: DataFrame) -> DataFrame:
    """Payload time of every record as one UTC timestamp, and producer skew."""
    return payload_times(log).select("partition", "offset", "payload_ts", "skew_ms")
