"""Column expressions shared by every operator.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation on the executors; no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number text accepted by the numeric parsers, after outer white space is
# stripped: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# The same number grammar used as a leading-prefix reader (chart series).
LEADING_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# Currency symbols removed from money text before parsing.
CURRENCY_SYMBOLS = ["$", "£", "€", "₹", "¥"]

# Date formats tried in this order; the first that reads the whole text wins.
# Month-first comes before day-first, and a bare year-month means day 1.
DATE_FORMATS = [
    "yyyy-M-d'T'H:m:s",
    "yyyy-M-d H:m:s",
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "d-MMM-yyyy",
    "MMM d, yyyy",
    "yyyy-MM",
]

# Shape of the text each date format can read. A format is only tried on
# text of its shape, which skips failing parse attempts (they are costly).
DATE_FORMAT_SHAPES = {
    "yyyy-M-d'T'H:m:s": r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}$",
    "yyyy-M-d H:m:s": r"^(?!0000)\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$",
    "yyyy-M-d": r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}$",
    "yyyy/M/d": r"^(?!0000)\d{4}/\d{1,2}/\d{1,2}$",
    "M/d/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "d-MMM-yyyy": r"^\d{1,2}-[A-Za-z]{3}-\d{4}$",
    "MMM d, yyyy": r"^[A-Za-z]{3} \d{1,2}, \d{4}$",
    "yyyy-MM": r"^\d{4}-\d{1,2}$",
}

# How text of any of these shapes begins; other text is no date and needs no further look.
DATE_START = r"^(\d{1,4}[-/]|[A-Za-z]{3} \d)"

# ISO-shaped formats read by Spark's own strict cast, which is much cheaper
# than a pattern formatter; on text of the format's shape both accept and
# reject exactly the same values (impossible dates give null).
_ISO_CASTS = {
    "yyyy-M-d'T'H:m:s": lambda s: s.try_cast("timestamp_ntz"),
    "yyyy-M-d H:m:s": lambda s: s.try_cast("timestamp_ntz"),
    "yyyy-M-d": lambda s: s.try_cast("date").cast("timestamp_ntz"),
    "yyyy/M/d": lambda s: F.translate(s, "/", "-").try_cast("date").cast("timestamp_ntz"),
}

# Transaction type codes and the labels they stand for (exact, after strip).
TXN_TYPE_CODES = {"C": "Credit", "CR": "Credit", "D": "Debit", "DR": "Debit"}

# Characters that count as white space at the ends of text: the characters
# for which Python's str.isspace() is true.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove all white space (tabs, newlines, Unicode spaces) at both ends.

    `trim` without arguments only removes the ASCII space; `btrim` with the
    full white-space set does the job without a regular expression.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def parse_number(c: Column | str) -> Column:
    """Read number text as double; anything outside the grammar is null.

    The regular expression guards the cast so that suffixes Java accepts
    (`12d`, `5f`), `NaN` and `Infinity` never parse.
    """
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def delete_chars(c: Column | str, chars: list[str]) -> Column:
    """Delete every occurrence of each literal character or string."""
    out = col_of(c)
    single = "".join(ch for ch in chars if len(ch) == 1)
    if single:
        out = F.translate(out, single, "")
    for ch in chars:
        if len(ch) != 1:
            out = F.replace(out, F.lit(ch), F.lit(""))
    return out


def parse_amount(c: Column | str, symbols: list[str] | None = None) -> Column:
    """Money text to double: strip, drop currency symbols and commas, parse.

    `(5)`, `12 USD`, `pending` and other unparseable text become null.
    """
    syms = CURRENCY_SYMBOLS if symbols is None else list(symbols)
    cleaned = delete_chars(strip(c), syms + [","])
    return F.when(cleaned.rlike(NUMBER_PATTERN), cleaned.try_cast("double"))


def parse_timestamp(c: Column | str, formats: list[str] | None = None, stripped: bool = False) -> Column:
    """Date or date-time text to `timestamp_ntz`, trying each format in order.

    Parsing is strict: impossible dates (`2025-02-30`), two-digit years and
    trailing text give null. The result carries no time zone. `stripped` says
    that the text has no outer white space, which saves looking for it.
    """
    s = col_of(c) if stripped else strip(c)
    fmts = DATE_FORMATS if formats is None else formats
    attempts = []
    for f in fmts:
        shape = DATE_FORMAT_SHAPES.get(f)
        fast = _ISO_CASTS.get(f)
        attempt = fast(s) if fast is not None else F.try_to_timestamp(s, F.lit(f)).cast("timestamp_ntz")
        attempts.append(F.when(s.rlike(shape), attempt) if shape else attempt)
    parsed = F.coalesce(*attempts)
    return F.when(s.rlike(DATE_START), parsed) if all(f in DATE_FORMAT_SHAPES for f in fmts) else parsed


def parse_date(c: Column | str, formats: list[str] | None = None) -> Column:
    """Date text to `DateType` using :func:`parse_timestamp`."""
    return F.to_date(parse_timestamp(c, formats))


def iso_date(c: Column | str) -> Column:
    """Date text rewritten as `yyyy-MM-dd`, null when it does not parse."""
    return F.date_format(parse_timestamp(c), "yyyy-MM-dd")


def normalize_txn_type(c: Column | str) -> Column:
    """Strip a transaction type and map C/CR to Credit and D/DR to Debit."""
    s = strip(c)
    return map_values(s, TXN_TYPE_CODES)


def map_values(c: Column | str, mapping: dict) -> Column:
    """Replace whole values found in `mapping`; others (and null targets) stay."""
    c = col_of(c)
    if not mapping:
        return c
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, c), c)


# strftime directives and their Spark datetime pattern equivalents.
STRFTIME_DIRECTIVES = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
    "%y": "yy",
    "%b": "MMM",
    "%B": "MMMM",
    "%a": "EEE",
    "%A": "EEEE",
    "%j": "DDD",
    "%p": "a",
    "%I": "hh",
    "%f": "SSSSSS",
    "%%": "%",
}


def strftime_to_spark(fmt: str) -> str:
    """Translate a strftime format into a Spark datetime pattern.

    Literal text is quoted; an unknown directive raises ValueError.
    """
    out: list[str] = []
    literal: list[str] = []

    def flush():
        if literal:
            text = "".join(literal).replace("'", "''")
            out.append(f"'{text}'")
            literal.clear()

    i = 0
    while i < len(fmt):
        if fmt[i] == "%":
            d = fmt[i : i + 2]
            if d not in STRFTIME_DIRECTIVES:
                raise ValueError(f"unsupported strftime directive {d!r}")
            if d == "%%":
                literal.append("%")
            else:
                flush()
                out.append(STRFTIME_DIRECTIVES[d])
            i += 2
        else:
            literal.append(fmt[i])
            i += 1
    flush()
    return "".join(out)


def format_dates(c: Column | str, output_format: str = "%Y-%m-%d") -> Column:
    """Parse date text and write it with a strftime format; failures are null."""
    return F.date_format(parse_timestamp(c), strftime_to_spark(output_format))


def to_boolean(c: Column | str) -> Column:
    """Truthiness cast: boolean tokens parse, numbers are true when nonzero."""
    c = col_of(c)
    s = F.lower(strip(c.cast("string")))
    num = parse_number(s)
    return (
        F.when(c.isNull(), F.lit(None).cast("boolean"))
        .when(s.isin("true", "t", "yes", "y"), F.lit(True))
        .when(s.isin("false", "f", "no", "n", ""), F.lit(False))
        .when(num.isNotNull(), num != 0)
    )


def leading_number(c: Column | str) -> Column:
    """Longest leading number after leading white space, or 0 when none."""
    s = F.ltrim(col_of(c), F.lit(WHITESPACE))
    text = F.regexp_extract(s, LEADING_NUMBER_PATTERN, 0)
    value = F.when(text != "", text.try_cast("double"))
    return F.coalesce(F.when(value != 0, value), F.lit(0.0))


def snake_case(name: str) -> str:
    """Column name to snake case: TxnId -> txn_id, 'Transaction Date' -> transaction_date."""
    import re

    s = re.sub(r"(.)([A-Z][a-z]+)", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = s.lower().replace(" ", "_").replace("-", "_")
    return re.sub(r"_+", "_", s)


def snake_case_col(c: Column | str) -> Column:
    """The same renaming rule as :func:`snake_case` applied to a text column."""
    s = F.regexp_replace(col_of(c), r"(.)([A-Z][a-z]+)", "$1_$2")
    s = F.regexp_replace(s, r"([a-z0-9])([A-Z])", "$1_$2")
    s = F.translate(F.lower(s), " -", "__")
    return F.regexp_replace(s, "_+", "_")


def safe_pct(part: Column, whole: Column, digits: int | None = None) -> Column:
    """100 * part / whole, null when whole is zero or null."""
    v = F.try_divide(part * F.lit(100.0), whole)
    return F.round(v, digits) if digits is not None else v


def mib(c: Column | str) -> Column:
    return col_of(c) / F.lit(1048576.0)
