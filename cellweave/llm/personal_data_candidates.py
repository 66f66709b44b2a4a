"""Extract candidate PII spans, with features describing their format and surrounding context.

The patterns use possessive quantifiers and lookbehinds so that Java matches them in linear time
and without recursion, even on very long runs of digits or letters.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from cellweave.llm.corpus import let


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost non-overlapping matches become candidate spans.

    Only texts that pass the prefilter named by ``trigger`` are searched. A match that satisfies
    the SQL condition ``certain`` is always treated as PII.
    """

    kind: str
    trigger: str
    pattern: str
    certain: str = "false"


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_AT = r" ?[\[(](?i:at)[\])] ?"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?| (?i:dot) )"
_TOKEN_CHAR = "[A-Za-z0-9_+/-]"
_PREFILTERS = {
    "digit": "text RLIKE '[0-9]'",
    "at_sign": "contains(text, '@')",
    "plus": "contains(text, '+')",
    "colon": "contains(text, ':')",
    "bracket": "contains(text, '[') OR contains(text, '(')",
}

GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "true",
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "octets"
    ),
    CandidateGenerator(
        "card", "digit", "[0-9](?:[ -]?[0-9])++", "luhn AND n_digits BETWEEN 16 AND 19"
    ),
    CandidateGenerator(
        "phone", "plus", r"\+[0-9][ ().0-9-]+[0-9]", "n_digits BETWEEN 8 AND 15"
    ),
    CandidateGenerator(
        "email",
        "bracket",
        rf"(?U)(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", "colon", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "card", "digit", "(?<![0-9])[3-6][0-9]{3}(?:[ -]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![0-9])\(?[0-9]{2,5}\)?[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])",
    ),
    CandidateGenerator(
        "national_id", "digit", "(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", "digit", "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
    ),
    CandidateGenerator(
        "birth_date",
        "digit",
        "(?<![0-9])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9])",
    ),
    CandidateGenerator(
        "secret",
        "digit",
        f"(?<!{_TOKEN_CHAR})(?=[A-Za-z_+/-]*+[0-9]){_TOKEN_CHAR}{{16,}}+",
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Keywords that typically precede each kind of PII, and those that precede a non-PII number.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write",
    "ip": "ip|address|host|server|client|from",
    "card": "card|visa|amex|pay|paid",
    "phone": "phone|tel|call|fax|mobile|cell",
    "national_id": "ssn|social security|tax",
    "iban": "iban|account|bank|transfer",
    "birth_date": "born|birth|dob",
    "secret": "token|secret|key|passw|bearer|auth",
}
_NON_PII_KEYWORDS = (
    "version|order|invoice|isbn|serial|part|commit|sha|checksum|total|tracking|ref"
)
_CONTEXT_BYTES = 40

# The Luhn step of doubling a digit and summing the result's digits is a character substitution.
_LUHN_DOUBLED_SQL = "translate(digits, '0123456789', '0246813579')"
_LUHN_CHECK_SQL = f"""n_digits BETWEEN 12 AND 19 AND aggregate(
    sequence(1, n_digits), 0,
    (total, i) -> total + int(substr(if(i % 2 = 0, {_LUHN_DOUBLED_SQL}, digits), -i, 1))) % 10 = 0"""
_VALID_OCTETS_SQL = (
    "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)
_KEYWORD_CASES_SQL = " ".join(
    f"WHEN '{kind}' THEN before RLIKE '(?<![a-z])({keywords})'"
    for kind, keywords in _CONTEXT_KEYWORDS.items()
)

_FEATURE_EXPRESSIONS = {
    **{f"by_{i}": f"generator = {i}" for i in range(len(GENERATORS))},
    "length": "end - start",
    "digit_count": "n_digits",
    "digit_share": "n_digits / (end - start)",
    "first_digit": "ascii(digits)",
    "capitals": "regexp_count(value, '[A-Z]')",
    "separators": "regexp_count(value, '[^A-Za-z0-9]')",
    "spaces": "regexp_count(value, ' ')",
    "dots": "regexp_count(value, '[.]')",
    "letter_digit_changes": "regexp_count(value, '[A-Za-z][0-9]')",
    "hexadecimal": "value RLIKE '^[0-9a-f]++$'",
    "bracketed": "contains(value, ')')",
    "passes_luhn": "luhn",
    "valid_octets": "octets",
    "announced": f"CASE kind {_KEYWORD_CASES_SQL} END",
    "announced_harmless": f"before RLIKE '(?<![a-z])({_NON_PII_KEYWORDS})'",
    "assigned": "before RLIKE '[=:] ?.?$'",
    "joined_before": "before RLIKE '([a-z0-9+]|[a-z0-9][./:-])$'",
    "joined_after": "after RLIKE '^[./:-]?[a-z0-9]'",
    "number_before": "before RLIKE '[0-9] $'",
    "number_after": "after RLIKE '^ [0-9]'",
}
FEATURES = tuple(_FEATURE_EXPRESSIONS)


def extract_candidates(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per candidate span of each distinct ``row_key``, with its ``FEATURES``.

    Each span has a ``kind``, code point offsets ``start`` and ``end``, byte offsets ``byte_start``
    and ``byte_end``, and a ``certain`` flag.
    """
    prefilters = struct(*(expr(sql).alias(name) for name, sql in _PREFILTERS.items()))
    candidates = let(
        prefilters,
        lambda flags: concat(
            *(_extract_matches(i, g, flags) for i, g in enumerate(GENERATORS))
        ),
    )
    cumulative_window = Window.partitionBy("row_key", "generator").orderBy("number")
    cumulative_window = cumulative_window.rowsBetween(Window.unboundedPreceding, 0)
    certain_cases_sql = " ".join(
        f"WHEN {i} THEN {g.certain}" for i, g in enumerate(GENERATORS)
    )
    return (
        docs.select("row_key", *carry, inline(candidates))
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumn("byte_end", F.sum("byte_advance").over(cumulative_window))
        .withColumn("kind", lit([g.kind for g in GENERATORS])[col("generator")])
        .selectExpr(
            "*",
            "end - length(value) AS start",
            "byte_end - octet_length(value) AS byte_start",
            "regexp_replace(value, '[^0-9]', '') AS digits",
            "regexp_count(value, '[0-9]') AS n_digits",
        )
        .selectExpr("*", f"{_LUHN_CHECK_SQL} AS luhn", f"{_VALID_OCTETS_SQL} AS octets")
        .selectExpr(
            *("row_key", *carry, "kind", "start", "end", "byte_start", "byte_end"),
            f"CASE generator {certain_cases_sql} END AS certain",
            *(f"double({sql}) AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items()),
        )
    )


def _extract_matches(
    generator_index: int, generator: CandidateGenerator, prefilters: Column
) -> Column:
    """Return a generator's matches, each with its context and end offset from the previous end."""

    def extract_context(text: Column, start: int) -> Column:
        return lower(
            substring(text.cast("binary"), start, _CONTEXT_BYTES).cast("string")
        )

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                lit(generator_index).alias("generator"),
                i.alias("number"),
                value.alias("value"),
                (length(gaps[i]) + length(value)).alias("advance"),
                (octet_length(gaps[i]) + octet_length(value)).alias("byte_advance"),
                extract_context(gaps[i], -_CONTEXT_BYTES).alias("before"),
                extract_context(gaps[i + 1], 1).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps_expr = when(size(values) > 0, split("text", generator.pattern))
        return let(gaps_expr, lambda gaps: build_match_structs(values, gaps))

    matches = regexp_extract_all("text", lit(generator.pattern), 0)
    return let(
        when(prefilters[generator.trigger], matches).otherwise(array()), locate_matches
    )
