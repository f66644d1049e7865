"""Find credentials in texts by their form and by their entropy.

Strings of a known form are always reported. Other long strings are candidates: a window
slides over each one, and the Shannon entropy of the characters in it is kept up to date
from their counts as one enters and one leaves. A string whose highest entropy is above
the threshold of its character class is reported unless an allow-list pattern matches it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What each kind of credential looks like, and how many characters of a group make it one.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ASSIGN_VALUE_LENGTH = 6
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"[A-Za-z0-9+/_-]{24,}={0,2}"
WINDOW = 20
REPLACEMENT = "[removed]"
# Long arrays and strings are worked on in blocks of this size.
BLOCK = 256


@dataclass(frozen=True)
class CharacterClass:
    """Strings that match `pattern` throughout need an entropy of `threshold` bits a character."""

    pattern: str
    threshold: float


# Tried in this order. A window of 20 characters can reach 4.32 bits, of hex digits 4. Long words
# and names in camel case stay below the thresholds of the two classes without digits.
CLASSES = (
    CharacterClass(r"^[0-9]+$", 9.0),
    CharacterClass(r"^([0-9a-f]+|[0-9A-F]+)$", 3.0),
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+$", 3.7),
    CharacterClass(r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+$", 3.9),
    CharacterClass(r"^([a-z]+|[A-Z]+)$", 3.95),
    CharacterClass(r"^[A-Za-z]+$", 4.1),
)
# A candidate is also judged by its parts between these, if they are as long as a window: keys
# often have a prefix, and the words of a path or a slug are shorter.
SEPARATOR = r"[-_/+]"
# Long strings that are no secrets: placeholders, paths, UUIDs and runs of the alphabet.
ALLOWED = (
    r"(?i)example|placeholder|your[_-]|x{6,}|0{8,}|1234567|abcdefg",
    r"(/[A-Za-z_-]+){3,}",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", "\\x27") + "'"


def _running(items: str, kind: str, start: str, step: str, emit: str) -> str:
    """SQL for an array with an item of type `kind` for each element x of `items`, made by `emit`.

    `emit` and `step` see the state s.state, which `start` sets and `step` moves on. Appending to an
    array copies it, so items are gathered in blocks; the work stays in proportion to the elements.
    """
    return f"""
      transform(array({items}), items ->
        aggregate(
          transform(sequence(1, greatest(size(items), 1), {BLOCK}), i -> slice(items, i, {BLOCK})),
          struct({start} as state, cast(array() as array<array<{kind}>>) as blocks),
          (t, block) -> transform(
            array(aggregate(block, struct(t.state as state, cast(array() as array<{kind}>) as found),
              (s, x) -> struct({step} as state, array_append(s.found, {emit}) as found))),
            r -> struct(r.state as state, array_append(t.blocks, r.found) as blocks))[0],
          t -> flatten(t.blocks)))[0]"""


def _spans(text: str, pattern: str, kind: str, holds: str = "true", extra: str = "array()") -> str:
    """SQL for the matches of a pattern as (start, stop, rank, kind), in code points, stop exclusive.

    The texts between the matches give their places: x.`0` is the text before a match
    x.`1`. `holds` may drop the match; it may look at an array `extra`, as x.`2`.
    """
    found = _running(
        f"arrays_zip(split({text}, {_quoted(pattern)}, -1), regexp_extract_all({text}, {_quoted(pattern)}, 0), {extra})",
        "struct<start:int,stop:int,holds:boolean>",
        "0",
        "cast(s.state + char_length(x.`0`) + coalesce(char_length(x.`1`), 0) as int)",
        f"""struct(cast(s.state + char_length(x.`0`) as int) as start,
          cast(s.state + char_length(x.`0`) + coalesce(char_length(x.`1`), 0) as int) as stop,
          x.`1` is not null and {holds} as holds)""",
    )
    return f"""
      case when {text} rlike {_quoted(pattern)} then
        transform(filter({found}, m -> m.holds), m -> struct(m.start as start, m.stop as stop, {KINDS.index(kind)} as rank, '{kind}' as kind))
      else cast(array() as array<struct<start:int,stop:int,rank:int,kind:string>>) end"""


def peak_entropy(string: str, window: int = WINDOW) -> str:
    """SQL for the highest entropy, in bits a character, of any window over an ASCII string.

    The state is the sum of count x log2(count) over the characters in the window. When one
    leaves and one enters, it changes by two terms, which need only these characters' counts in
    what stays. A string shorter than the window is one window. A long one is scanned in
    pieces that overlap by a window less one character.
    """
    width = f"least({window}, char_length(piece))"
    gain = "(case when {0} > 0 then ({0} + 1) * log2({0} + 1) - {0} * log2({0}) else 0D end)"  # from count n to n + 1
    stays = f"substring(piece, greatest(1, i - {width} + 1), least(i, {width}) - 1)"
    count = "(char_length(step.stays) - char_length(replace(step.stays, {0}, '')))"
    return f"""
      array_max(transform(array(regexp_extract_all({string}, '.{{1,{BLOCK}}}', 0)), pieces ->
        transform(
          transform(pieces, (p, k) -> if(k = 0, p, concat(right(pieces[k - 1], {window - 1}), p))),
          piece -> aggregate(
            transform(sequence(1, char_length(piece)), i -> struct(i as i, {stays} as stays, substring(piece, i, 1) as enters,
              case when i > {width} then substring(piece, i - {width}, 1) end as leaves)),
            struct(0D as total, 1e9D as least),
            (w, step) -> transform(
              array(w.total + {gain.format(count.format("step.enters"))}
                - coalesce({gain.format(count.format("step.leaves"))}, 0D)),
              total -> struct(total as total, if(step.i >= {width}, least(w.least, total), w.least) as least))[0],
            w -> log2({width}) - w.least / {width})))[0])"""


def _high_entropy(string: str) -> str:
    """SQL: no allow-list pattern matches, and the string or a long part has an entropy above its class's threshold.

    A string that holds a key of known form is reported as such, so it isn't measured.
    """
    allowed = " or ".join(f"{string} rlike {_quoted(p)}" for p in (*ALLOWED, ACCESS, HEX))
    cases = " ".join(f"when p rlike {_quoted(c.pattern)} then {c.threshold}D" for c in CLASSES)
    parts = f"filter(split({string}, {_quoted(SEPARATOR)}), p -> char_length(p) >= {WINDOW})"
    return f"""(not ({allowed}) and exists(array_distinct(concat(array({string}), {parts})),
      p -> (case {cases} end) is not null and {peak_entropy("p")} >= (case {cases} end)))"""


def _apart(spans: str) -> str:
    """SQL: sorted spans without the `entropy` ones that touch another kind's.

    One pass forwards meets those that begin within an earlier span, one backwards those that reach a later one.
    """
    span = "struct<start:int,stop:int,rank:int,kind:string>"
    known = f"x.rank < {KINDS.index('entropy')}"
    for items, start, step, clear in (
        ("{0}", "0", f"if({known}, greatest(s.state, x.stop), s.state)", "s.state <= x.start"),
        ("reverse({0})", str(2**31 - 1), f"if({known}, least(s.state, x.start), s.state)", "s.state >= x.stop"),
    ):
        spans = f"filter({_running(items.format(spans), span, start, step, f'if({known} or {clear}, x, null)')}, x -> x is not null)"
    return spans


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every row with `secrets`: spans (start, stop, rank, kind) by start, then kind.

    Spans count code points and exclude their stop. Matches of one kind don't overlap; those
    of several kinds may, but an `entropy` span that touches another is left out. A null or
    empty text has none. A column named secrets is replaced.
    """
    value = f"regexp_extract_all(_text, {_quoted(ASSIGN)}, 2)"
    known = [
        _spans("_text", ASSIGN, "assign", f"char_length(x.`2`) >= {ASSIGN_VALUE_LENGTH}", value),
        _spans("_text", ACCESS, "access"),
        _spans("_text", HEX, "hex"),
    ]
    others = _spans("_text", CANDIDATE, "entropy", _high_entropy("x.`1`"))
    return (
        documents.drop("secrets")
        .withColumn("_text", F.coalesce(F.col(f"`{text}`"), F.lit("")))
        .withColumn("_known", F.expr(f"concat({', '.join(known)})"))
        .withColumn("_others", F.expr(others))
        .withColumn("_both", F.expr("array_sort(concat(_known, _others))"))
        .withColumn("secrets", F.expr(f"if(size(_known) = 0 or size(_others) = 0, _both, array_sort({_apart('_both')}))"))
        .drop("_text", "_known", "_others", "_both")
    )


def span_text(spans: str) -> Column:
    """The spans of an expression as kind:start:stop, joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')")


def remove_secrets(found: DataFrame, text: str = "text", replacement: str = REPLACEMENT) -> DataFrame:
    """Replace each run of overlapping `secrets` in the text; the column goes."""
    # What is kept before each secret begins where the ones before it end; None if they overlap it.
    gaps = _running(
        "secrets",
        "struct<first:int,stop:int>",
        "0",
        "greatest(s.state, x.stop)",
        "struct(if(x.start < s.state, null, s.state) as first, x.start as stop)",
    )
    cleaned = F.expr(
        f"""case when size(secrets) = 0 then `{text}` else
          transform(array(split(`{text}`, '')), characters -> concat(
            array_join(transform(filter({gaps}, g -> g.first is not null),
              g -> concat(array_join(slice(characters, g.first + 1, g.stop - g.first), ''), '{replacement}')), ''),
            array_join(slice(characters, array_max(transform(secrets, s -> s.stop)) + 1, size(characters)), '')))[0] end"""
    )
    return found.withColumn(text, cleaned).drop("secrets")
