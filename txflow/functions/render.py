"""Text rendering of records, in printf semantics (Java's ``String.format``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def none_text(c: Column) -> Column:
    """Text of a value, 'None' when it is NULL (as the console consumer prints)."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def signed_money(amount: Column) -> Column:
    """'$' then the amount with its sign and two decimals: '$+12.50', '$-3.00'."""
    return F.format_string("$%+.2f", amount.cast("double"))


def grouped_money(amount: Column) -> Column:
    """Amount with thousands separators and two decimals: '-1,234.50'."""
    return F.format_string("%,.2f", amount.cast("double"))


def two_decimals(x: Column) -> Column:
    return F.format_string("%.2f", x.cast("double"))


def capitalize_first(s: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def transaction_line(n: Column, account: Column, amount: Column, type_: Column, tid: Column) -> Column:
    return F.format_string("[%4d] Account %4s | %10s | %-12s | %s", n, none_text(account), signed_money(amount),
                           none_text(type_), none_text(tid))


def contract_line(n: Column, account: Column, amount: Column, type_: Column, description: Column) -> Column:
    return F.concat(F.format_string("[%3d] ", n),
                    F.format_string("Account: %4d | Amount: %10s | Type: %-12s | Description: %s",
                                    account, signed_money(amount), type_, none_text(description)))
