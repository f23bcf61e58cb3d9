"""Money text to decimal amounts.

Catalog exports write money as text such as ``$1,299.99 `` (dollar sign,
thousands commas, usually a trailing blank). Two readers exist:

* strict, used by the loader: ``$`` and ``,`` are removed anywhere and outer
  white space is trimmed; anything that is then not a plain signed decimal is
  refused;
* lenient, used by analyses: ``$``, ``,`` and every white-space character are
  removed; anything unreadable becomes NULL.

Both round half up to cents and refuse amounts of 10^8 or more, which do not
fit the stored ``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
MONEY_TYPE = "decimal(10,2)"
MONEY_LIMIT = 10 ** 8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def _amount(text: Column) -> Column:
    # try_cast rounds half up to the target scale and gives NULL on overflow,
    # which is exactly the 10^8 limit of decimal(10,2).
    return F.when(is_plain_decimal(text), text.try_cast(MONEY_TYPE))


def money_lenient_text(c) -> Column:
    return F.regexp_replace(_col(c), r"[$,\s]", "")


def money_lenient(c) -> Column:
    """Analysis reader: remove ``$``, ``,`` and white space; junk gives NULL."""
    return _amount(money_lenient_text(c))


def _strict_text(c) -> Column:
    return F.regexp_replace(F.regexp_replace(_col(c), r"[$,]", ""), r"^\s+|\s+$", "")


def money_strict(c) -> Column:
    """Loader reader: amount, or NULL when the text must be refused."""
    return _amount(_strict_text(c))


def money_strict_ok(c) -> Column:
    """True when the text is NULL or a readable amount under the strict rules."""
    c = _col(c)
    return c.isNull() | money_strict(c).isNotNull()
