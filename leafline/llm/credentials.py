"""Find credentials in texts: known forms, and strings too random to be words.

Known forms are assignments to secret names, access key ids and long hex runs.
Further candidates are unbroken strings of 20 or more characters with a digit.
A window of 20 characters slides over each.  It keeps the count of every
character; one enters and one leaves at each step, and the Shannon entropy
follows from the two counts that change.  A candidate whose highest entropy
reaches the limit of its character class is a secret, unless the allow-list
describes it.  All work is done by SQL functions, in time that grows with the
length of the text and the number of secrets, not with their square.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.common import read_corpus, text_or_empty

# Kind, pattern, part of the match that is measured, and its least length.
KNOWN_FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
WINDOW_CHARS = 20
# Character class of a whole candidate and its least entropy in bits; the first class that fits counts.
ENTROPY_LIMITS = (
    (r"^[0-9]+$", 9.9),  # digits alone are numbers, never secrets
    (r"^([0-9a-f]+|[0-9A-F]+)$", 2.9),
    (r"^([0-9a-z]+|[0-9A-Z]+)$", 3.3),
    (r"^", 3.5),
)
# Random-looking strings that are no secrets: UUIDs and documentation samples.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"EXAMPLE",
)
# So are slugs and paths: strings of which every piece between separators is a word or a number.
SEPARATORS, PLAIN_PIECE = r"[-_/=+]+", r"^([A-Za-z]?[a-z]*|[A-Z]+|[0-9]+)$"
REDACTED = "[secret]"
# Arrays are walked in parts of this size, as adding to an array copies it.
PART = 256
# The characters of candidates; their counts take five bits each, twelve to a number.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_BITS, _PER_NUMBER = 5, 12


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once; a function over array elements computes what it refers to each time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _parts(array: Column) -> Column:
    """The array cut into arrays of ``PART`` elements."""

    def cut(whole: Column) -> Column:
        count = F.ceil(F.size(whole) / PART).cast("int")
        numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(numbers, lambda i: F.slice(whole, i * PART + 1, PART))

    return _once(array, cut)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each whole number of the array, all before it put together by ``combine``, starting from 0."""

    def walk(array: Column, start: Column, value: Callable[[Column], Column]) -> Column:
        begin = F.struct(start.alias("now"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(array, begin, lambda s, x: F.struct(
            combine(s["now"], value(x)).alias("now"), F.concat(s["seen"], F.array(s["now"])).alias("seen")), lambda s: s["seen"])

    def scan(parts: Column) -> Column:
        starts = walk(parts, F.lit(0), lambda part: F.aggregate(part, F.lit(0), combine))
        return F.flatten(F.zip_with(parts, starts, lambda part, start: walk(part, start, lambda x: x)))

    return _once(_parts(values), scan)


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _spans(text: Column, rank: int, kind: str, pattern: str, part: int, least: int) -> Column:
    """(start, rank, kind, end, value) of each match, in code points; the gaps between matches give the positions."""

    def placed(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
        sizes = F.zip_with(hits, gaps, lambda hit, gap: F.length(hit) + F.length(gap))
        ends = _once(sizes, lambda known: F.zip_with(
            _running(known, lambda a, b: a + b), known, lambda before, size: before + size))
        return F.zip_with(ends, hits, lambda end, hit: F.struct(
            (end - F.length(hit)).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), hit.alias("value")))

    found = _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    long_enough = F.filter(found, lambda s: F.length(F.regexp_extract(s["value"], pattern, part)) >= least)
    none = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int, value: string>>")
    return F.when(text.rlike(pattern), long_enough).otherwise(none)


def highest_entropy(value: Column, window: int = WINDOW_CHARS) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` neighbouring characters of ``value``.

    Only for strings of the characters in ``SYMBOLS``, and windows of at most 31.
    """
    chars = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)

    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(0.0)

    def bit(char: Column) -> Column:
        return (char % _PER_NUMBER) * _BITS

    def count_of(counts: Column, char: Column) -> Column:
        number = F.element_at(counts, F.floor(char / _PER_NUMBER).cast("int") + 1)
        return F.call_function("shiftright", number, bit(char)).bitwiseAND(F.lit(2**_BITS - 1))

    def changed(counts: Column, char: Column, by: int) -> Column:
        place = F.floor(char / _PER_NUMBER).cast("int")
        return F.transform(counts, lambda n, i: n + F.when(i == place, F.call_function("shiftleft", F.lit(by).cast("long"), bit(char))).otherwise(0))

    def slide(state: Column, pair: Column) -> Column:
        at, counts = state["at"], state["counts"]
        full = at >= window
        char, left = pair["enters"], pair["leaves"]
        kept = F.when(full, changed(counts, left, -1)).otherwise(counts)
        lost = F.when(full, count_of(counts, left)).otherwise(0)
        held = count_of(counts, char) - F.when(full & (left == char), 1).otherwise(0)
        total = state["total"] + F.when(full, weight(lost - 1) - weight(lost)).otherwise(0.0) + weight(held + 1) - weight(held)
        entropy = F.when(at + 1 >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct((at + 1).alias("at"), changed(kept, char, 1).alias("counts"), total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

    numbers = -(-len(SYMBOLS) // _PER_NUMBER)
    start = F.struct(
        F.lit(0).alias("at"), F.array_repeat(F.lit(0).cast("long"), numbers).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    pairs = _once(chars, lambda all_chars: F.zip_with(
        all_chars, F.slice(F.concat(F.array_repeat(F.lit(0), window), all_chars), 1, F.size(all_chars)),
        lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves"))))
    return F.aggregate(pairs, start, slide, lambda s: s["best"])


def is_slug(value: Column) -> Column:
    """Whether separators cut ``value`` into words and numbers only; the first word may follow a number directly."""
    pieces = F.split(F.regexp_replace(value, "^[0-9]+", ""), SEPARATORS)
    return (F.size(pieces) > 1) & F.forall(pieces, lambda piece: piece.rlike(PLAIN_PIECE))


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``out``: an array of (start, kind, end, value), by start and kind.

    Kinds are assign, access, hex and entropy; positions count code points and
    ``end`` is exclusive.  Entropy spans inside a known form are left out, and
    only they heed the allow-list.  Null and empty texts have none.  A column
    already named ``out`` is replaced.
    """
    whole = text_or_empty(text)

    def limit(value: Column) -> Column:
        return F.coalesce(*[F.when(value.rlike(pattern), bits) for pattern, bits in ENTROPY_LIMITS])

    def is_random(span: Column) -> Column:
        fits = ~is_slug(span["value"]) & (highest_entropy(span["value"]) >= limit(span["value"]))
        for pattern in allowed:
            fits = ~span["value"].rlike(pattern) & fits
        return fits

    last = len(KNOWN_FORMS)
    spans = [_spans(whole, rank, *form) for rank, form in enumerate(KNOWN_FORMS)]
    candidates = _spans(whole, last, "entropy", CANDIDATE, 0, WINDOW_CHARS)
    both = docs.withColumn(out, F.array_sort(F.concat(*spans, candidates)))
    # By start, known forms first: a span lies inside a known one if any before it reaches as far.
    known_ends = F.transform(out, lambda s: F.when(s["rank"] < last, s["end"]).otherwise(0))
    marked = F.zip_with(out, _running(known_ends, _larger), lambda s, reach: F.struct(s.alias("span"), reach.alias("reach")))
    new = F.filter(marked, lambda m: (m["span"]["rank"] < last) | (m["span"]["end"] > m["reach"]) & is_random(m["span"]))
    shape = "array<struct<start: int, kind: string, end: int, value: string>>"
    return both.withColumn(out, F.when(F.size(out) > 0, F.transform(
        new, lambda m: F.struct(*[m["span"][name].alias(name) for name in ("start", "kind", "end", "value")]))).otherwise(F.array().cast(shape)))


def redact(docs: DataFrame, text: str = "text", secrets: str = "secrets", mark: str = REDACTED) -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping ones become one mark, other texts stay as they are."""
    whole, spans = F.col(text), F.col(secrets)
    reach = _running(F.transform(spans, lambda s: s["end"]), _larger)
    # Text is only reached from its start, so each part of the spans first takes out its own stretch.
    gaps = F.zip_with(spans, reach, lambda s, before: F.struct(before.alias("start"), s["start"].alias("end")))

    def hidden(part: Column) -> Column:
        begin = part[0]["start"]
        taken = F.substring(whole, begin + 1, F.array_max(F.transform(part, lambda g: g["end"])) - begin)
        return _once(taken, lambda stretch: F.array_join(F.transform(part, lambda g: F.when(
            g["end"] >= g["start"], F.concat(F.substring(stretch, g["start"] - begin + 1, g["end"] - g["start"]), F.lit(mark)),
        ).otherwise("")), ""))

    rest = F.substring(whole, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(whole))
    return docs.withColumn(text, F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(_parts(gaps), hidden), ""), rest)).otherwise(whole))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report for every document the secrets it holds, by kind and place."""
    found = find_secrets(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(form[0]).alias(f"n_{form[0]}") for form in KNOWN_FORMS],
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
