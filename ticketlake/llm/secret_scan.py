"""Finding and redacting credentials, by known shapes and by entropy. SQL functions only, no shuffle.

Three rules find the known shapes. The entropy scan finds the rest: for each character class, every
run of that class's characters is a candidate, a window slides over it, and the run is reported if
some window is as disordered as a random key. An allow-list suppresses harmless candidates.
"""

import codecs
import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from ticketlake.llm.columns import let, prefix_scan, text_or_empty


@dataclass(frozen=True)
class SecretRule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet, and the bits per character from which a window of it counts as random."""

    alphabet: str
    window: int
    min_entropy: float

    @property
    def candidates(self) -> str:
        members = "".join(
            each if each.isalnum() else f"\\{each}" for each in self.alphabet
        )
        return f"[{members}]{{{self.window},}}"


# A value assigned to a credential's name, a cloud access key id, and a long lower-case hex string.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Hex, upper-case keys, and both base64 alphabets. About 99 in 100 random windows reach each bar.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, window=32, min_entropy=3.25),
    CharacterClass(ascii_uppercase + digits, window=20, min_entropy=3.4),
    CharacterClass(ascii_letters + digits + "+/_-", window=24, min_entropy=3.9),
)

# Candidates that look random and are harmless. Each pattern is searched for in the candidate.
ALLOW_LIST = (
    r"^[0-9/_+-]+$",  # numbers and dates
    r"^[A-Z/_+-]+$",  # upper-case words
    r"^(?!.*(?:[0-9][A-Za-z]|[A-Z](?![a-z]{2})))",  # words, camelCase names, slugs and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # integrity hashes of web resources
    r"(?i)example|placeholder|changeme",  # keys from documentation
    r"(?i)abcdefgh|01234567",  # alphabets
)

ENTROPY_KIND = "entropy"
REDACTION_MARKER = "[REDACTED]"


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """``(doc_id, secrets)`` for every row, with ``secrets`` as ``secret_spans`` gives them.

    A null or empty text has none. Null ids and repeated rows pass through; other columns are ignored.
    """
    return docs.select(
        "doc_id",
        secret_spans(text_or_empty(), rules, classes, allow_list).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """``docs`` with one ``marker`` in place of each stretch of overlapping secrets in ``text``.

    Every row and every other column stays as it is, and a null text stays null.
    """
    text = col("text")
    spans = secret_spans(text_or_empty(), rules, classes, allow_list)
    return docs.withColumn(
        "text",
        let(
            spans,
            lambda found: when(
                size(found) > 0, _redact_spans(text, found, marker)
            ).otherwise(text),
        ),
    )


def secret_spans(
    text: Column,
    rules: Sequence[SecretRule],
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> Column:
    """An array of ``(kind, start, end)`` in code points, end exclusive.

    It is ordered by start, then by rule, with ``ENTROPY_KIND`` last. Spans of different kinds may
    overlap. The allow-list applies to the entropy scan only, so a rule's findings always stay.
    """
    found = [_rule_spans(text, rule, order) for order, rule in enumerate(rules)]
    found += [_entropy_spans(text, each, allow_list, len(rules)) for each in classes]
    ordered = sort_array(concat(*found))
    return let(
        ordered,
        lambda spans: transform(
            F.filter(spans, lambda span, i: ~span.eqNullSafe(get(spans, i - 1))),
            lambda span: struct(
                *(span[field].alias(field) for field in ("kind", "start", "end"))
            ),
        ),
    )


def peak_entropy(candidate: Column, characters: CharacterClass) -> Column:
    """The highest Shannon entropy, in bits per character, of any full window of ``candidate``.

    With counts c in a window of w characters the entropy is log2 w - Σ c log2 c / w. A step changes
    the counts of the entering and the leaving character only, and with them two terms of the sum.
    """
    window = characters.window
    symbols = transform(
        split(candidate, ""), lambda each: instr(lit(characters.alphabet), each) - 1
    )

    def term(count: Column) -> Column:
        return when(count > 1, count * log2(count)).otherwise(0.0)

    def tally(counts: Column, total: Column, lowest: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), lowest.alias("lowest")
        )

    def slide(state: Column, entering: Column, leaving: Column, full: Column) -> Column:
        counts = state["counts"]
        gained = counts[entering]
        lost = get(counts, leaving)
        change = term(gained + 1) - term(gained) + term(lost - 1) - term(lost)
        total = state["total"] + when(entering.eqNullSafe(leaving), 0.0).otherwise(
            change
        )
        moved = _increment_count(_increment_count(counts, entering, 1), leaving, -1)
        return tally(moved, total, least(state["lowest"], when(full, total)))

    def lowest_total(codes: Column) -> Column:
        return aggregate(
            sequence(lit(0), size(codes) - 1),
            tally(
                array_repeat(lit(0), len(characters.alphabet)), lit(0.0), lit(math.inf)
            ),
            lambda state, i: slide(
                state, codes[i], get(codes, i - window), i >= window - 1
            ),
            lambda state: state["lowest"],
        )

    return math.log2(window) - let(symbols, lowest_total) / window


def _increment_count(counts: Column, place: Column, amount: int) -> Column:
    """``counts`` with ``amount`` added at ``place``; unchanged if ``place`` is null."""

    def changed(old: Column) -> Column:
        before = F.slice(old, 1, place)
        after = F.slice(old, place + 2, size(old))
        return coalesce(concat(before, array(old[place] + amount), after), old)

    return let(counts, changed)


def _rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    def long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match, rule.pattern, rule.group)) >= rule.min_length
        )

    return _find_match_spans(text, rule.pattern, long_enough, rule.kind, order)


def _entropy_spans(
    text: Column, characters: CharacterClass, allow_list: Sequence[str], order: int
) -> Column:
    def suspicious(candidate: Column) -> Column:
        allowed = reduce(
            operator.or_,
            (candidate.rlike(pattern) for pattern in allow_list),
            lit(False),
        )
        return ~allowed & (
            peak_entropy(candidate, characters) >= characters.min_entropy
        )

    return _find_match_spans(
        text, characters.candidates, suspicious, ENTROPY_KIND, order
    )


def _find_match_spans(
    text: Column,
    pattern: str,
    accept: Callable[[Column], Column],
    kind: str,
    order: int,
) -> Column:
    """The accepted matches of ``pattern``, placed by adding up the matches and the gaps between them."""

    def span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "order": lit(order),
            "end": end,
            "kind": lit(kind),
        }
        return when(
            accept(match),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    def placed(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(
            zip_with(matches, prefix_scan(strides, operator.add), span)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), placed)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Cuts the text as UTF-32, where a code point is found without reading all that precede it."""
    gap_starts = prefix_scan(array_prepend(spans["end"], 0), greatest)
    gap_ends = array_append(spans["start"], length(text))

    def kept(wide: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            piece = substring(wide, 4 * start + 1, 4 * (end - start))
            return when(
                start <= end, decode(concat(lit(codecs.BOM_UTF32_BE), piece), "UTF-32")
            )

        return array_join(zip_with(gap_starts, gap_ends, gap), marker)

    return let(encode(text, "UTF-32"), kept)
