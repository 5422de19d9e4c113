"""JSON payload helpers built on Spark's VARIANT type.

A payload is parsed once with ``try_parse_json`` and every field is then read
from the variant, which keeps the JSON type of each value: integers come back
as ``BIGINT``, decimals as ``DECIMAL(p,s)``, exponents as ``DOUBLE``, strings as
``STRING``, ``true``/``false`` as ``BOOLEAN`` and ``null`` as ``VOID``.  An
absent key gives SQL NULL, so absent and null stay apart.

Producers written in Python emit the bare literals ``NaN``, ``Infinity`` and
``-Infinity``, which strict JSON rejects.  Such payloads are re-read with those
literals turned into marked strings, so the object still parses and the field
is known to hold a non-finite number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker prefixed to a non-finite number literal that was turned into a string.
NON_FINITE_MARK = "\u0000"
_NON_FINITE = r"([:\[,]\s*)(-?Infinity|NaN)(\s*[,\]}])"


def parse_payload(text: Column) -> Column:
    """Variant of a JSON text, or NULL when it is not JSON at all."""
    lenient = F.try_parse_json(F.regexp_replace(text, _NON_FINITE, '$1"\\\\u0000$2"$3'))
    return F.coalesce(F.try_parse_json(text), lenient)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object, false otherwise (never NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The field as a variant: SQL NULL when absent, variant null when JSON null."""
    return F.variant_get(v, f"$.{name}", "variant")


def kind(v: Column, name: str) -> Column:
    """JSON type name of a field: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>.

    NULL when the field is absent.
    """
    return F.schema_of_variant(field(v, name))


def is_absent(v: Column, name: str) -> Column:
    return field(v, name).isNull()


def is_null_or_absent(v: Column, name: str) -> Column:
    t = kind(v, name)
    return t.isNull() | (t == "VOID")


def is_integer(t: Column) -> Column:
    """A JSON integer literal within the 64-bit range."""
    return t == "BIGINT"


def is_finite_number(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")


def is_non_finite(v: Column, name: str) -> Column:
    t = kind(v, name)
    return (t == "STRING") & F.try_variant_get(v, f"$.{name}", "string").startswith(NON_FINITE_MARK)


def is_number(v: Column, name: str) -> Column:
    """Any JSON number, the non-finite literals included."""
    return is_finite_number(kind(v, name)) | is_non_finite(v, name)


def get(v: Column, name: str, type_: str) -> Column:
    """Field value cast to a Spark type; NULL when absent, null or not castable."""
    return F.try_variant_get(v, f"$.{name}", type_)


def text(v: Column, name: str) -> Column:
    """Field as text: strings as they are, other JSON values as their JSON text."""
    return get(v, name, "string")


# ---------------------------------------------------------------- staged extraction
#
# A policy looks at each field's type and value several times.  Extracting
# every field once into its own column (``_x_<name>``, the field's variant, and
# ``_t_<name>``, its JSON type) and writing the policy over those columns keeps
# Spark from re-evaluating the extraction in every branch: the optimizer does
# not merge projections when that would duplicate non-trivial expressions.


def with_fields(df: DataFrame, text_col: Column, names, keep) -> DataFrame:
    """``keep`` columns plus ``_obj`` and, per field name, ``_x_<name>`` and ``_t_<name>``."""
    keep = list(keep)
    parsed = df.select(*keep, text_col.alias("_s")).select(*keep, "_s", parse_payload(F.col("_s")).alias("_v"))
    # A text that parsed as JSON and opens with '{' is an object.
    obj = F.col("_v").isNotNull() & F.coalesce(F.col("_s").rlike(r"^[ \t\n\r]*\{"), F.lit(False))
    signs = [_negative_zero("amount").alias("_neg0_amount")] if "amount" in names else []
    # The flag is only looked at for a zero amount, so the text is searched only then.
    fields = parsed.select(*keep, obj.alias("_obj"), *signs,
                           *[field(F.col("_v"), n).alias(f"_x_{n}") for n in names])
    return fields.select(*keep, "_obj", *[c for c in fields.columns if c.startswith("_neg0_")],
                         *[f"_x_{n}" for n in names],
                         *[F.schema_of_variant(F.col(f"_x_{n}")).alias(f"_t_{n}") for n in names])


def _negative_zero(name: str) -> Column:
    """The payload writes ``name`` as a negative zero (``-0.0``).

    VARIANT reads ``-0.0`` as a decimal zero and drops the sign, which a
    producer's own rendering keeps ('$-0.00'); this flag restores it.
    """
    zero = F.try_variant_get(field(F.col("_v"), name), "$", "double") == 0
    found = F.col("_s").rlike(rf'"{name}"\s*:\s*-0+(\.0*)?([eE][+-]?[0-9]+)?\s*[,}}\]]')
    return F.when(zero, found).otherwise(F.lit(False))


class Fields:
    """Column accessors over a frame made by ``with_fields``."""

    @staticmethod
    def obj() -> Column:
        return F.col("_obj")

    @staticmethod
    def t(name: str) -> Column:
        return F.col(f"_t_{name}")

    @staticmethod
    def get(name: str, type_: str) -> Column:
        return F.try_variant_get(F.col(f"_x_{name}"), "$", type_)

    @classmethod
    def double(cls, name: str) -> Column:
        """A numeric field as a double, keeping the sign of a negative zero."""
        v = cls.get(name, "double")
        return F.when((v == 0) & F.col(f"_neg0_{name}"), F.lit(-0.0)).otherwise(v)

    @classmethod
    def absent(cls, name: str) -> Column:
        return cls.t(name).isNull()

    @classmethod
    def null_or_absent(cls, name: str) -> Column:
        return cls.t(name).isNull() | (cls.t(name) == "VOID")

    @classmethod
    def int32(cls, name: str) -> Column:
        return F.when(cls.t(name) == "BIGINT", cls.get(name, "int"))

    @classmethod
    def finite_number(cls, name: str) -> Column:
        return is_finite_number(cls.t(name))

    @classmethod
    def non_finite(cls, name: str) -> Column:
        return (cls.t(name) == "STRING") & cls.get(name, "string").startswith(NON_FINITE_MARK)

    @classmethod
    def number(cls, name: str) -> Column:
        return cls.finite_number(name) | cls.non_finite(name)
