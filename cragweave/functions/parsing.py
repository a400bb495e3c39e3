"""Column expressions that read numbers, grades, years and type text.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.  Surrounding white space is allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Text -> double when the whole trimmed text is a decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.btrim(c, F.lit(" \t\n\r\f\u000b")).try_cast("double"))


def strip_chars(c, chars_class: str) -> Column:
    """Remove the characters of a regex class from both ends (Python's ``str.strip(chars)``)."""
    return F.regexp_replace(_col(c), rf"^[{chars_class}]+|[{chars_class}]+$", "")


# Grade remainders that mean "easier than the first numbered step".
EASY_GRADES = ["-easy", "3rd", "4th", "Easy 5th"]


def grade_to_number(c, least: float = 0.0, first_step: float = 1.0) -> Column:
    """Numeric difficulty of a YDS or Hueco label.

    Drop a leading ``V`` or ``5.``; the easy remainders score ``least``;
    otherwise ``least + first_step`` plus the first rule that applies:
    a letter ending a-d adds the mean letter offset (a -0.5, b -0.25,
    c 0.25, d 0.5) to the number; a trailing + or - adds or takes 0.5; two
    numbers joined by dashes or spaces give their mean; otherwise the number
    left once + - / are trimmed from both ends.  Unreadable labels give null.
    """
    s = _col(c)
    g = (F.when(s.startswith("V"), F.substring(s, 2, 1 << 30))
         .when(s.startswith("5."), F.substring(s, 3, 1 << 30))
         .otherwise(s))

    def count_of(ch: str) -> Column:
        return F.length(g) - F.length(F.replace(g, F.lit(ch), F.lit("")))

    na, nb, nc, nd = count_of("a"), count_of("b"), count_of("c"), count_of("d")
    letter_adj = (na * -0.5 + nb * -0.25 + nc * 0.25 + nd * 0.5) / (na + nb + nc + nd)
    by_letter = parse_decimal(strip_chars(g, "abcd/")) + letter_adj
    head = F.substring(g, 1, F.length(g) - 1)
    by_sign = (parse_decimal(head)
               + F.when(g.endswith("+"), F.lit(0.5)).otherwise(F.lit(-0.5)))
    nums = F.regexp_extract_all(g, F.lit(r"\d+"), 0)
    by_range = (F.element_at(nums, 1).cast("double") + F.element_at(nums, 2).cast("double")) / 2.0
    plain = parse_decimal(strip_chars(g, r"+\-/"))
    core = (F.when(g.rlike("[abcd]$"), by_letter)
            .when(g.rlike(r"[+-]$"), by_sign)
            .when(g.rlike(r"\d+[- ]+\d+"), by_range)
            .when(g.rlike(r"\d"), plain))
    return (F.when(s.isNull(), F.lit(None).cast("double"))
            .when(g.isin(*EASY_GRADES), F.lit(float(least)))
            .otherwise(F.lit(float(least + first_step)) + core))


def first_year(c) -> Column:
    """First run of four ASCII digits as an integer, else null."""
    y = F.regexp_extract(_col(c), r"[0-9]{4}", 0)
    return F.when(y != "", y.cast("int"))


# Style words that become flags when a piece of the type text equals them.
STYLE_WORDS = ["Boulder", "Trad", "Sport", "TR", "Aid", "Ice", "Mixed", "Alpine", "Chipped"]
# Catalog priority for a row's single style, and the reports' order.
CATALOG_STYLE_ORDER = ["mixed", "ice", "aid", "tr", "alpine", "trad", "sport", "chipped", "boulder"]
REPORT_STYLE_ORDER = ["trad", "tr", "sport", "boulder"]


def type_descriptor_columns(c) -> dict[str, Column]:
    """Flags, pitches, feet and commitment read from a ``', '``-separated type text.

    The last matching piece wins for pitches, feet and commitment.  A null
    type gives false flags and null values.
    """
    pieces = F.coalesce(F.split(_col(c), ", "), F.array().cast("array<string>"))
    out: dict[str, Column] = {}
    for w in STYLE_WORDS:
        out[w.lower()] = F.array_contains(pieces, F.lit(w))

    def last_match(pattern: str, group: int) -> Column:
        hits = F.filter(pieces, lambda p: p.rlike(pattern))
        last = F.try_element_at(hits, F.lit(-1))
        return F.regexp_extract(last, pattern, group)

    pitch = last_match(r"^(\d+) pitch", 1)
    feet = last_match(r"^(\d+)'", 1)
    commit = F.try_element_at(F.filter(pieces, lambda p: p.rlike(r"Grade [IV]+")), F.lit(-1))
    out["pitches"] = F.when(pitch != "", pitch.cast("double"))
    out["feet"] = F.when(feet != "", feet.cast("double"))
    out["commitment"] = F.try_element_at(F.split(commit, " "), F.lit(-1))
    return out


def first_true(flag_order: list[str]) -> Column:
    """Name of the first true flag column in ``flag_order``, else null."""
    return F.coalesce(*[F.when(F.col(f), F.lit(f)) for f in flag_order])


def coordinate_columns(c) -> dict[str, Column]:
    """Latitude and longitude from ``"lat, lon"`` (comma, optional white space);
    text without a comma is no coordinate and gives neither."""
    parts = F.split(_col(c), r",\s*")
    return {
        "latitude": parse_decimal(F.when(F.size(parts) > 1, F.try_element_at(parts, F.lit(1)))),
        "longitude": parse_decimal(F.try_element_at(parts, F.lit(2))),
    }


def ascii_nickname(name, fallback) -> Column:
    """ASCII letters of ``name`` in lower case, or ``fallback`` when none."""
    letters = F.lower(F.regexp_replace(_col(name), "[^A-Za-z]", ""))
    return F.when(F.coalesce(letters, F.lit("")) != "", letters).otherwise(_col(fallback))
