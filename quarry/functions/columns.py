"""General column expressions: dates as text, packed keys, ratios, report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_part(text, part: str) -> Column:
    """Slice a date held as text.

    ``"year"`` takes characters 7 to 10 (``MM/DD/YYYY``), ``"month"`` the first
    seven characters (``YYYY-MM`` of an ISO date).
    """
    c = _col(text)
    if part == "year":
        return F.substring(c, 7, 4)
    if part == "month":
        return F.substring(c, 1, 7)
    raise ValueError(f"unknown date part {part!r}")


def pack_fields(*cols, sep: str = ";") -> Column:
    """Join fields into one composite text key; a null field becomes empty text."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def unpack_field(packed, index: int, sep: str = ";", as_type: str | None = None) -> Column:
    """Field ``index`` (1-based) of a packed key; empty text becomes null."""
    part = F.split_part(_col(packed), F.lit(sep), F.lit(index))
    part = F.when(part == "", F.lit(None)).otherwise(part)
    return part if as_type is None else part.try_cast(as_type)


def ratio_metrics(a, b) -> dict[str, Column]:
    """``a / b``, ``a * 100 / b`` and ``ln(a / b)``, null where ``b`` is zero."""
    ratio = F.try_divide(_col(a).cast("double"), _col(b))
    return {
        "ratio": ratio,
        "percent": F.try_divide(_col(a).cast("double") * 100, _col(b)),
        "log_ratio": F.ln(ratio),
    }


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Promote the fields of struct ``column`` to top-level columns."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")


def format_stats(labelled: list[tuple[str, object]], sep: str = ", ") -> Column:
    """One report line such as ``avg=1.5, min=1.0`` from labelled columns."""
    parts = [F.concat(F.lit(f"{label}="), F.coalesce(_col(c).cast("string"), F.lit("null")))
             for label, c in labelled]
    return F.concat_ws(sep, *parts)
