"""Secrets in texts: known shapes, and strings that look random beyond doubt.

Three patterns find assigned passwords and tokens, access keys and long hex
strings. Every other long string is put through a battery of randomness tests
over the alphabet of its likely encoding. A string that passes them all is
reported if ordinary text of its length would hardly do so, at a stated rate of
false discoveries over the whole table.

Everything here is Spark's own expressions; positions count code points.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrends.operators.joins import materialize
from clicktrends.tables import load

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6
# Takes the place of every character of a known shape while other strings are sought.
MASK = "\0"
# Strings of at least 20 characters that touch no known shape, the candidates of the test battery.
CANDIDATE = rf"(?<![A-Za-z0-9+/_={MASK}-])[A-Za-z0-9+/_=-]{{20,}}+(?!{MASK})"
KINDS = ("assign", "access", "hex", "random")

# Letters from the most to the least frequent in text: ordinary strings keep to the first half of every alphabet.
LETTERS, DIGITS = "etaoinsrhldcumfpgwybvkxjqz", "0123456789"
BOTH_CASES = "".join(c + c.upper() for c in LETTERS)
# Alphabets by the first pattern that a string fits. "-" and "_" are read as "+" and "/".
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[a-z]+$", LETTERS),
    ("^[A-Z]+$", LETTERS.upper()),
    ("^[A-Z2-7]+$", LETTERS.upper() + "234567"),
    ("^[0-9a-z]+$", LETTERS + DIGITS),
    ("^[0-9A-Z]+$", LETTERS.upper() + DIGITS),
    ("^[0-9A-Za-z]+$", BOTH_CASES + DIGITS),
    ("", BOTH_CASES + DIGITS + "+/"),
)
# A random string fails one of the three tests about once in a hundred.
MAX_DEVIATION = 3.3
# Sum of the three statistics for ordinary words run together: mean at length 0, growth a character, and lower spread.
# Measured on English, German, French and Spanish words in all cases, with digits, hyphens and slashes.
ORDINARY_SUM, ORDINARY_GROWTH, ORDINARY_SPREAD = 3.5, 0.28, 4.0
FALSE_DISCOVERIES = 0.01
# Evidence is counted in steps of half a nat, up to this many.
STEPS = 400

# Pieces of a text whose positions are added up together.
RUN_PIECES = 256

SPAN = "struct<start:int,kind:int,end:int>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _parts(text: Column, pattern: str, min_group: int = 0) -> Column:
    """The text as ``gap, found, group`` pieces: each match with the gap before it, and a last gap without a match."""
    regex = F.lit(pattern)
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("found"),
                        F.regexp_extract_all(text, regex, F.lit(2 if min_group else 0)).alias("group"))


def _matches(text: Column, pattern: str, kind: int, min_group: int = 0) -> Column:
    """Spans of the leftmost, non-overlapping matches; with ``min_group``, of those whose group 2 is that long.

    The running length of gaps and matches gives the positions, first within
    runs of pieces and then over the runs, so that time grows with the text.
    """

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        fits = F.length(part["group"]) >= min_group  # the last gap has no match after it
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(fits, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def runs(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(parts), F.lit(RUN_PIECES))
        return F.transform(starts, lambda i: F.aggregate(F.slice(parts, i, RUN_PIECES), first, add))

    def moved(found: Column) -> Column:
        offsets = F.aggregate(found, F.array(F.lit(0)),
                              lambda seen, run: F.array_append(seen, F.element_at(seen, -1) + run["at"]))
        return F.flatten(F.zip_with(found, F.slice(offsets, 1, F.size(found)), lambda run, by: F.transform(
            run["spans"], lambda s: F.struct((s["start"] + by).alias("start"), s["kind"], (s["end"] + by).alias("end")))))

    return F.when(text.rlike(pattern), _once(_once(_parts(text, pattern, min_group), runs), moved)).otherwise(first["spans"])


def _masked(text: Column) -> Column:
    """The text with every character of a known shape masked; all other characters keep their places."""
    def mask(shape: tuple[str, int]) -> Callable[[Column], Column]:
        pattern, least = shape

        def piece(part: Column) -> Column:
            found = F.when(F.length(part["group"]) >= least, F.repeat(F.lit(MASK), F.length(part["found"])))
            return F.concat(part["gap"], F.coalesce(found, part["found"], F.lit("")))

        return lambda t: F.when(t.rlike(pattern), F.array_join(F.transform(_parts(t, pattern, least), piece), "")).otherwise(t)

    for shape in ((ASSIGNED, MIN_ASSIGNED), (ACCESS_KEY, 0), (LONG_HEX, 0)):
        text = _once(text, mask(shape))
    return text


def base_spans(text: Column) -> Column:
    """Spans of the three known shapes, by start, then in the order assign, access, hex."""
    return F.array_sort(F.concat(_matches(text, ASSIGNED, 0, MIN_ASSIGNED), _matches(text, ACCESS_KEY, 1),
                                 _matches(text, LONG_HEX, 2)))


def battery(string: Column) -> Column:
    """Three test statistics, ``even, runs, serial``, with ``length`` and ``encoding``; each
    is about standard normal for a random string.

    How often two of its characters are equal (the chi-squared test for an even
    use of the alphabet), how rarely neighbours lie in different halves of the
    alphabet, and the serial correlation about the alphabet's middle. Ordinary
    text makes all three large.
    """
    return _once(F.translate(F.rtrim(string, F.lit("=")), "-_", "+/"),
                 lambda s: _once(F.struct(s.alias("s"), _encoding(s).alias("encoding")), _statistics))


def _encoding(string: Column) -> Column:
    chosen = F.lit(len(ENCODINGS) - 1)
    for i, (pattern, _) in reversed(list(enumerate(ENCODINGS[:-1]))):
        chosen = F.when(string.rlike(pattern), i).otherwise(chosen)
    return chosen


def _statistics(coded: Column) -> Column:
    string, alphabet = coded["s"], F.get(F.array(*(F.lit(letters) for _, letters in ENCODINGS)), coded["encoding"])
    n, size = F.length(string).cast("double"), F.length(alphabet).cast("double")
    chars = F.filter(F.split(string, ""), lambda c: c != "")

    def total(array: Column, of: Callable[[Column], Column]) -> Column:
        return F.aggregate(array, F.lit(0.0), lambda x, y: x + of(y))

    squares = total(F.array_distinct(chars), lambda c: F.pow(n - F.length(F.replace(string, c, F.lit(""))), F.lit(2.0)))
    expected = n * (n - 1) / 2 / size
    even = ((squares - n) / 2 - expected) / F.sqrt(F.greatest(expected * (1 - 1 / size), F.lit(0.25)))

    values = F.transform(chars, lambda c: F.instr(alphabet, c) - (size + 1) / 2)
    pairs = F.arrays_zip(F.slice(values, 1, F.greatest(F.size(values) - 1, F.lit(0))).alias("x"),
                         F.slice(values, 2, F.size(values)).alias("y"))
    steps = F.greatest(n - 1, F.lit(1.0))
    changes = total(pairs, lambda p: ((p["x"] > 0) != (p["y"] > 0)).cast("double"))
    serial = total(pairs, lambda p: p["x"] * p["y"]) / ((size * size - 1) / 12)
    return F.struct(even.alias("even"), ((steps / 2 - changes) / F.sqrt(steps / 4)).alias("runs"),
                    (serial / F.sqrt(steps)).alias("serial"), n.alias("length"), coded["encoding"].alias("encoding"))


def evidence(tests: Column) -> Column:
    """Half-nat steps of evidence that a string is random and not ordinary text; 0 if it fails one of its three ``tests``.

    The steps are minus twice the logarithm of the chance that ordinary text of
    this length gives so small a sum of the three statistics.
    """
    names = ("even", "runs", "serial")
    random = F.greatest(*(F.abs(tests[t]) for t in names)) <= MAX_DEVIATION
    usual = ORDINARY_SUM + ORDINARY_GROWTH * tests["length"]
    below = (usual - sum((tests[t] for t in names), F.lit(0.0))) / ORDINARY_SPREAD
    # Minus the logarithm of the normal distribution's tail, within one percent.
    nats = below * below / 2 + F.ln(math.sqrt(2 * math.pi) * (0.661 * below + 0.339 * F.sqrt(below * below + 5.51)))
    return F.when(random & (below > 0), F.least(F.floor(2 * nats), F.lit(STEPS))).otherwise(0).cast("int")


def random_spans(text: Column) -> Column:
    """Spans of all candidates, each with its hash, encoding and evidence."""
    found = _once(_masked(text), lambda t: F.when(t.rlike(CANDIDATE), F.arrays_zip(
        _matches(t, CANDIDATE, 3).alias("span"), F.regexp_extract_all(t, F.lit(CANDIDATE), F.lit(0)).alias("string"))))
    rated = F.transform(found, lambda c: _once(battery(c["string"]), lambda tests: F.struct(
        c["span"].alias("span"), F.xxhash64(c["string"]).alias("hash"), tests["encoding"].alias("encoding"),
        evidence(tests).alias("steps"))))
    return F.coalesce(rated, F.array().cast(f"array<struct<span:{SPAN},hash:long,encoding:int,steps:int>>"))


def least_evidence(tried: DataFrame, rate: float = FALSE_DISCOVERIES) -> list[int]:
    """For each encoding, the steps from which at most ``rate`` of the reported strings are expected to be ordinary text.

    ``tried`` holds the arrays of :func:`random_spans` as ``tried``. Half of all
    ordinary strings give no evidence, so the strings without any tell how many
    ordinary ones there are, and with them how many reach each level by chance. A string
    that occurs many times counts once.
    """
    found = tried.select(F.explode("tried").alias("t")).groupBy("t.encoding", "t.steps").agg(F.countDistinct("t.hash"))
    counts: list[dict[int, int]] = [{} for _ in ENCODINGS]
    for encoding, steps, count in found.collect():  # at most STEPS + 1 rows an encoding
        counts[encoding][steps] = count
    return [_least(c, rate) for c in counts]


def _least(counts: dict[int, int], rate: float) -> int:
    ordinary = min(sum(counts.values()), 2 * (counts.get(0, 0) + 1))
    reached, least = 0, STEPS + 1
    for steps in sorted(counts, reverse=True):
        reached += counts[steps]
        if steps and ordinary * math.exp(-steps / 2) <= rate * reached:
            least = steps
    return least


def _reported(tried: Column, least: list[int]) -> Column:
    needed = F.array(*map(F.lit, least))
    return F.filter(tried, lambda t: t["steps"] >= F.get(needed, t["encoding"]))["span"]


def found_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` (arrays of start, kind, end) of every row, by start, then kind."""
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select("doc_id", text.alias("text")).withColumn("base", base_spans(F.col("text")))
    tried = materialize(scanned.select("doc_id", "base", random_spans(F.col("text")).alias("tried")))
    least = least_evidence(tried)
    added = _reported(F.col("tried"), least)
    return tried.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def _written(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every row; a NULL text counts as empty.

    ``spans`` lists kind:start:end of all finds, those of the test battery as
    ``random``; ``base_sha256`` is the digest of the list without these.
    Repeated rows each get theirs; other columns are ignored.
    """
    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found_spans(docs).select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """All documents, with every secret in their texts replaced by ``mark``; overlapping finds become one mark.

    ``n_chars``, where there is such a column, follows the new text. NULL texts stay NULL.
    """
    text = F.coalesce("text", F.lit(""))
    tried = docs.select(random_spans(text).alias("tried"))
    least = least_evidence(tried)

    def clean(line: Column) -> Column:
        added = _reported(random_spans(line), least)

        def cut(seen: Column, span: Column) -> Column:
            apart = span["start"] >= seen["at"]
            kept = F.substring(line, seen["at"] + 1, span["start"] - seen["at"])
            return F.struct(F.greatest(seen["at"], span["end"]).alias("at"),
                            F.when(apart, F.concat(seen["out"], kept, F.lit(mark))).otherwise(seen["out"]).alias("out"))

        first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.aggregate(F.array_sort(F.concat(base_spans(line), added)), first, cut, lambda end: F.concat(
            end["out"], F.substring(line, end["at"] + 1, F.length(line))))

    # No secret crosses a line break, so that only lines with something like a secret are cut.
    suspect = "|".join((ASSIGNED, ACCESS_KEY, LONG_HEX, CANDIDATE))
    lines = F.transform(F.split("text", "\n"), lambda line: F.when(line.rlike(suspect), clean(line)).otherwise(line))
    clean = F.when(F.col("text").rlike(suspect), F.array_join(lines, "\n")).otherwise(F.col("text"))
    out = docs.withColumn("text", F.when(F.col("text").isNotNull(), clean))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(load(spark, folder, "documents"))
