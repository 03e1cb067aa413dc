"""Secrets in texts: known forms, and strings that are random by a battery of tests.

A long run of key characters is a secret if it looks drawn at random from the
alphabet of its encoding: its characters are spread evenly (chi-squared), change
between the alphabet's halves as often as chance would have it (runs), and do
not follow from the one before (serial correlation). How surely an ordinary string
is ruled out depends on the length and on how often characters repeat in the
table's own words; the share of false finds is limited over the whole table, for each encoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import hold, staged

# The known forms, in the order in which spans that start together are listed.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
ASSIGNED_LENGTH = 8
KINDS = ("assign", "access", "hex", "random")
# Runs of key characters that are tested.
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings from the narrowest: what a run consists of and the alphabet that it is then drawn from.
ENCODINGS = (
    ("[0-9a-f]*", DIGITS + "abcdef"),
    ("[0-9A-F]*", DIGITS + "ABCDEF"),
    ("[A-Z2-7]*", UPPER + "234567"),
    ("[0-9a-z]*", DIGITS + LOWER),
    ("[0-9A-Za-z]*", DIGITS + UPPER + LOWER),
    ("[0-9A-Za-z+/]*", UPPER + LOWER + DIGITS + "+/"),
    (".*", UPPER + LOWER + DIGITS + "-_+/"),
)
# Ordinary strings: words too short to be tested.
WORD = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{8,19}(?![A-Za-z0-9+/_-])"
# Chance that two characters of a word are equal, as in written language, and the pairs of characters for which it counts beside those seen.
EQUAL, EQUAL_PAIRS = 0.06, 1000
# How much more often than in a random string two characters of an ordinary one are equal, at least: decimal digits among hexadecimal ones.
ORDINARY = 1.6
# Significance at which a test finds a run not random, and the share of false finds allowed among all.
NOT_RANDOM, FALSE_FINDS = 0.001, 0.05
# Running sums are taken in blocks of so many lengths.
SUMMED = 512


def normal_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, right to about 1e-7 and never zero."""
    x = F.least(F.abs(z), F.lit(37.0))
    t = 1 / (1 + 0.2316419 * x)
    # Coefficients of the usual five-term approximation (Zelen and Severo).
    terms = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-x * x / 2) * 0.3989422804014327 * terms
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _running(values: Column) -> Column:
    start = F.array(F.lit(0).cast("long"))
    return F.aggregate(values, start, lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))


def with_spans(rows: DataFrame, *keep: str, text: str, pattern: str, name: str) -> DataFrame:
    """``keep`` and ``name``: the pattern's leftmost non-overlapping matches in ``text`` as ``start``, ``end`` (code points) and ``match``."""
    some = F.col(text).rlike(pattern)
    none = F.array().cast("array<string>")
    found = hold(
        rows,
        *keep,
        pieces=F.when(some, F.split(text, pattern, -1)).otherwise(none),
        matches=F.when(some, F.regexp_extract_all(F.col(text), F.lit(f"({pattern})"), F.lit(1))).otherwise(none),
    )
    both = F.zip_with(F.slice("pieces", F.lit(1), F.size("matches")), "matches", lambda p, m: (F.length(p) + F.length(m)).cast("long"))
    summed = hold(found, *keep, "matches", lengths=both)
    parts = F.transform(F.sequence(F.lit(0), F.floor(F.size("lengths") / SUMMED).cast("int")), lambda b: _running(F.slice("lengths", b * SUMMED + 1, F.lit(SUMMED))))
    summed = hold(summed, *keep, "matches", parts=parts)
    bases = _running(F.transform("parts", lambda p: F.element_at(p, -1)))
    ends = F.flatten(F.zip_with("parts", F.slice(bases, F.lit(1), F.size("parts")), lambda p, b: F.transform(F.slice(p, F.lit(2), F.size(p)), lambda x: x + b)))
    span = lambda m, e: F.struct((e - F.length(m)).alias("start"), e.alias("end"), m.alias("match"))
    return hold(summed, *keep, **{name: F.zip_with("matches", ends, span)})


def alphabet(run: Column) -> Column:
    """The characters of the narrowest encoding that ``run`` can be of."""
    found = F.lit(ENCODINGS[-1][1])
    for form, characters in reversed(ENCODINGS[:-1]):
        found = F.when(run.rlike(f"^{form}$"), characters).otherwise(found)
    return found


def _squares(run: Column) -> Column:
    """The sum of the squares of how often each character occurs."""
    times = F.transform(F.array_distinct(F.split(run, "")), lambda c: F.pow(F.length(run) - F.length(F.replace(run, c, F.lit(""))), F.lit(2.0)))
    return F.aggregate(times, F.lit(0.0), lambda a, x: a + x)


def ordinary_repeats(texts: DataFrame) -> dict[str, float]:
    """For each encoding's alphabet, how much more often than in a random string two characters of an ordinary one are equal.

    Counted over all different words of ``text``. An encoding with few words
    follows the average over all, and that the usual rate of written language.
    """
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).distinct()
    n = F.length("word")
    sums = words.groupBy(alphabet(F.col("word")).alias("letters")).agg(F.sum((_squares(F.col("word")) - n) / 2).alias("equal"), F.sum(n * (n - 1) / 2).alias("pairs"))
    seen = {s["letters"]: (s["equal"], s["pairs"]) for s in sums.collect()}
    rate = lambda equal, pairs, usual: (equal + EQUAL_PAIRS * usual) / (pairs + EQUAL_PAIRS)
    average = rate(sum(e for e, _ in seen.values()), sum(p for _, p in seen.values()), EQUAL)
    return {letters: max(ORDINARY, rate(*seen.get(letters, (0, 0)), average) * len(letters)) for _, letters in ENCODINGS}


def _by_letters(letters: Column, values: dict[str, float]) -> Column:
    found = F.lit(None).cast("double")
    for key, value in values.items():
        found = F.when(letters == key, F.lit(float(value))).otherwise(found)
    return found


def evenness(run: Column, letters: Column, repeats: Column) -> tuple[Column, Column]:
    """Chance that an ordinary string of this length is as even as ``run``, drawn from ``letters``, and whether all tests find ``run`` random.

    ``repeats`` is how much more often than in a random string two characters of
    an ordinary one are equal. The chi-squared statistic of an ordinary string grows with its length while
    a random one's does not, so longer runs give surer answers.
    """
    n, size = F.length(run).cast("double"), F.length(letters).cast("double")
    free = size - 1
    add = lambda a, x: a + x
    chi = _squares(run) * size / n - n
    uneven = normal_tail((F.cbrt(chi / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))

    half = (F.length(letters) / 2).cast("int")
    sides = F.call_function("translate", run, letters, F.concat(F.repeat(F.lit("0"), half), F.repeat(F.lit("1"), F.length(letters) - half)))
    ones = F.length(F.replace(sides, F.lit("0"), F.lit(""))).cast("double")
    mean = 1 + 2 * ones * (n - ones) / n
    apart = F.abs(F.length(F.regexp_replace(sides, "0+|1+", "x")) - mean) / F.sqrt((mean - 1) * (mean - 2) / (n - 1))
    runs = F.when((ones > 1) & (ones < n - 1), 2 * normal_tail(apart)).otherwise(0.0)

    values = F.transform(F.split(run, ""), lambda c: F.instr(letters, c) - (size + 1) / 2)
    products = F.zip_with(values, F.slice(values, F.lit(2), F.length(run)), lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    serial = 2 * normal_tail(F.abs(F.aggregate(products, F.lit(0.0), add)) / (F.sqrt(n - 1) * (size * size - 1) / 12))

    excess = (n - 1) * (repeats - 1)
    ordinary = normal_tail((free + excess - chi) / F.sqrt(2 * free + 4 * excess))
    return ordinary, F.least(uneven, runs, serial) >= NOT_RANDOM / 3


def _limits(tested: DataFrame) -> dict[str, float]:
    """For each alphabet the largest chance at which finds stay within the allowed share of false ones (Benjamini and Hochberg).

    Chances are counted in bins of a tenth of a power of ten. All runs count as
    possibly ordinary, but only those that the tests find random as finds.
    """
    random = F.count(F.when(F.col("random"), 1))
    bins = tested.groupBy("letters", F.floor(F.log10("chance") * 10).alias("bin")).agg(F.count(F.lit(1)).alias("n"), random.alias("finds")).collect()
    limits = {}
    for letters in {b["letters"] for b in bins}:
        own = sorted((b for b in bins if b["letters"] == letters), key=lambda b: b["bin"])
        total, seen, limits[letters] = sum(b["n"] for b in own), 0, 0.0
        for b in own:
            seen += b["finds"]
            most = 10 ** ((b["bin"] + 1) / 10)
            if most <= FALSE_FINDS * seen / total:
                limits[letters] = most
    return limits


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, all secrets in its whole text as ``start``, ``kind``, ``end``.

    Spans count code points, ``end`` excluded, and are ordered by start and then
    kind: 0 an assignment to a key word, 1 an access key, 2 a long hexadecimal
    string, 3 a random string (see ``KINDS``). Each kind is
    found for itself, so spans of different kinds may overlap.
    Null and empty texts have no spans. Rows with null or repeated ids are scanned
    each for itself. An empty table gives an empty result. Other columns are not read.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text.alias("text"))
    keep = ["doc_id", "text"]
    for kind, pattern in zip(KINDS, (ASSIGN.replace("([", "(?:["), ACCESS, HEX, RUN), strict=True):
        rows = with_spans(rows, *keep, text="text", pattern=pattern, name=kind)
        keep.append(kind)
    long_enough = lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 1)) >= ASSIGNED_LENGTH
    known = F.concat(
        *[
            F.transform(F.filter(k, long_enough) if k == "assign" else F.col(k), lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("kind"), s["end"].alias("end")))
            for i, k in enumerate(KINDS[:3])
        ]
    )
    lettered = F.transform("random", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"), alphabet(s["match"]).alias("letters")))
    rows = hold(rows, "doc_id", known=known, lettered=lettered)
    repeats = ordinary_repeats(docs.select(text.alias("text")))

    def tested(s: Column) -> Column:
        chance, random = evenness(s["match"], s["letters"], _by_letters(s["letters"], repeats))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["letters"].alias("letters"), chance.alias("chance"), random.alias("random"))

    scanned = staged(rows.select("doc_id", "known", F.transform("lettered", tested).alias("runs")), "secret-scan")
    limits = _limits(scanned.select(F.inline("runs")))
    random = F.transform(
        F.filter("runs", lambda r: r["random"] & (r["chance"] < _by_letters(r["letters"], limits))), lambda r: F.struct(r["start"].alias("start"), F.lit(3).alias("kind"), r["end"].alias("end"))
    )
    return scanned.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))
