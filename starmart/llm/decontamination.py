"""Find documents that hold benchmark items, also with changed numbers, names or units.

Texts are brought into a template form: words in lower case without marks,
with numbers, names (a capitalised word inside a sentence) and units replaced
by a placeholder of their type.  Windows of a few template words are hashed
and joined to the windows of the benchmark items, so a question that was only
given new figures or people still matches.  What the placeholders stand for is
then compared along each match: one value of the item should always turn into
one value of the document, as it does when a question is re-parameterised and
seldom does by chance.  Where a few values break that rule, the windows without
them still count, and so do windows whose values are all unchanged.

Windows of the plain lower-case words are hashed too, so that verbatim copies
are found whatever the item is made of: a window in which placeholders are the
majority says too little as a template, and a capitalised word can be a name in
the document but open a sentence in the item.

Documents are filtered on the executors by a bitmap of the benchmark's window
hashes, whose size is fixed however large the benchmark is; only windows that
pass it reach the join.  Null and empty texts match nothing; items with fewer
words than a window are one window of their own length; items without a word
or id match nothing.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import ALPHANUMERIC, LOWER, groups, mix, read_table, split_words

#: Template words in a window.
WINDOW = 8
#: Consistent windows that make a match (fewer if the item has fewer).
MIN_WINDOWS = 5

#: Units of measure that are replaced by a placeholder.
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds
ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks
month months year years cent cents dollar dollars euro euros percent degree degrees meter meters metre metres
centimeter centimeters kilometer kilometers
""".split()

_UNIT_HASHES = np.sort(split_words([u.encode() for u in UNITS]).hashes)
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179, 0x9B05688C2B3E6C1F))
_BITMAP_BITS = 24
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?:\n"]] = True
_DIGIT, _CAPITAL, _SMALL = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_DIGIT[48:58] = _CAPITAL[65:91] = _SMALL[97:123] = True


@dataclass
class Template:
    """Template words of several texts, as hashes.

    ``values`` has what a placeholder stands for, else 0; ``plain`` has the
    words themselves.
    """

    words: np.ndarray
    values: np.ndarray
    first: np.ndarray
    plain: np.ndarray


def template(texts: list[str]) -> Template:
    found = split_words([t.encode("utf-8", "replace") for t in texts], ALPHANUMERIC, LOWER)
    buffer, starts, ends = found.buffer, found.starts, found.ends
    words, values = found.hashes.copy(), np.zeros(len(starts), np.uint64)
    if not len(starts):
        return Template(words, values, found.first, found.hashes)
    stops = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[buffer], dtype=np.int64)])
    opens = np.ones(len(starts), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    second = buffer[np.minimum(starts + 1, len(buffer) - 1)]
    kinds = [
        (_NUMBER, _DIGIT[buffer[starts]]),
        (_NAME, _CAPITAL[buffer[starts]] & _SMALL[second] & ~opens),
        (_UNIT, _UNIT_HASHES[np.searchsorted(_UNIT_HASHES, words) % len(_UNIT_HASHES)] == words),
    ]
    for placeholder, at in kinds:
        values[at] = found.hashes[at]
        words[at] = placeholder
    return Template(words, values, found.first, found.hashes)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; 0 for runs in which placeholders are the majority."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, slots = np.full(n, size, np.uint64), np.zeros(n, np.int8)
    for i in range(size):
        word = words[i : i + n]
        out = out * np.uint64(0x100000001B3) + word
        slots += (word == _NUMBER) | (word == _NAME) | (word == _UNIT)
    return np.where(2 * slots > size, np.uint64(0), mix(out))


def _both_hashes(made: Template, size: int) -> list[tuple[bool, np.ndarray]]:
    """Hashes of the template windows, then of the plain ones where they differ (elsewhere 0)."""
    of_template, of_plain = window_hashes(made.words, size), window_hashes(made.plain, size)
    return [(False, of_template), (True, np.where(of_plain == of_template, np.uint64(0), of_plain))]


_WINDOW_TYPE = "array<struct<hash:long,position:int,plain:boolean,slots:array<long>>>"


def _windows_of(made: Template, at: np.ndarray, hashes: np.ndarray, plain: bool, size: int, begin: int) -> list[dict]:
    return [
        {"hash": h, "position": p - begin, "plain": plain, "slots": [0] * size if plain else made.values[p : p + size].view(np.int64).tolist()}
        for p, h in zip(at.tolist(), hashes[at].view(np.int64).tolist())
    ]


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """The windows of every item: item_id, n_windows, n_templates, size, hash, position, plain, slots."""

    @F.arrow_udf(f"struct<size:int,windows:{_WINDOW_TYPE}>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for group in groups(texts):
            made = template(group)
            for begin, end in zip(made.first[:-1], made.first[1:]):
                size = int(min(window, end - begin))
                own = Template(made.words[begin:end], made.values[begin:end], made.first, made.plain[begin:end])
                both = _both_hashes(own, size) if size else []
                windows = [w for plain, hashes in both for w in _windows_of(own, np.flatnonzero(hashes), hashes, plain, size, 0)]
                out.append({"size": size, "windows": windows})
        return pa.array(out, pa.struct([("size", pa.int32()), ("windows", _ARROW_WINDOWS)]))

    made = items.where(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item_id"), cut(text).alias("cut"))
    n_windows = F.size(F.array_distinct("cut.windows.position")).alias("n_windows")
    n_templates = F.size(F.filter("cut.windows", lambda w: ~w["plain"])).alias("n_templates")
    return made.select("item_id", n_windows, n_templates, "cut.size", F.inline("cut.windows"))


_ARROW_WINDOWS = pa.list_(pa.struct([("hash", pa.int64()), ("position", pa.int32()), ("plain", pa.bool_()), ("slots", pa.list_(pa.int64()))]))


def _partners(votes: Counter) -> set[tuple[int, int]]:
    """Pairs of an item's and a document's value that are each other's most frequent partner."""
    of_item: dict[int, tuple] = {}
    of_doc: dict[int, tuple] = {}
    for (a, b), n in votes.items():
        rank = (n, a == b, a, b)
        of_item[a], of_doc[b] = max(of_item.get(a, rank), rank), max(of_doc.get(b, rank), rank)
    return {(a, b) for _, _, a, b in of_item.values() if of_doc[b][2] == a}


def judge_passage(windows: list, n_windows: int, n_templates: int, min_windows: int = MIN_WINDOWS) -> tuple[int, int] | None:
    """Number of an item's windows that a passage holds and of placeholders it changes; None if too few fit.

    ``windows`` has each window that matches: its position, whether it is one
    of plain words, the item's values and the document's values.  Of the item's
    ``n_windows`` positions, ``n_templates`` have a template window.
    """
    pairs = [(at, plain, {(a, b) for a, b in zip(own, other) if a or b}) for at, plain, own, other in windows]
    votes = Counter(pair for _, _, own in pairs for pair in own)
    exact = {at for at, _, own in pairs if all(a == b for a, b in own)}
    # One value for each of the item's values: every window fits.
    steady = len({a for a, _ in votes}) == len(votes)
    allowed = votes.keys() if steady else _partners(votes)
    fitting = {at for at, plain, own in pairs if not plain and own <= allowed}
    if len(exact) < min(min_windows, n_windows) and len(fitting) < max(1, min(min_windows, n_templates)):
        return None
    changed = {at + i for at, _, own, other in windows for i, (a, b) in enumerate(zip(own, other)) if a != b}
    return len(exact | fitting), len(changed)


def leaked_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    min_windows: int = MIN_WINDOWS,
) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: doc_id, item_id, n_windows (distinct windows of the item that
    fit), coverage (their share of the item's windows) and changed_slots
    (placeholders whose value differs from the item's; 0: an exact passage).
    """
    item_side = item_windows(items, item_id, item_text, window).checkpoint()
    sizes = [r[0] for r in item_side.select("size").distinct().collect()]
    # Positions in the bitmap: at most one for each of its bits.
    slot = F.shiftrightunsigned("hash", 64 - _BITMAP_BITS).cast("int")
    set_bits = item_side.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()
    bitmap = np.zeros(1 << _BITMAP_BITS, bool)
    bitmap[set_bits] = True
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(bitmap))

    @F.arrow_udf(_WINDOW_TYPE)
    def candidates(texts: pa.Array) -> pa.Array:
        known = packed.value
        out: list[list[dict]] = []
        for group in groups(texts):
            made, own = template(group), [[] for _ in group]
            for size in sizes:
                for plain, hashes in _both_hashes(made, size):
                    at = (hashes >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)
                    hit = np.flatnonzero((known[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 & (hashes != 0))
                    text_of = np.searchsorted(made.first, hit, "right") - 1
                    whole = hit + size <= made.first[text_of + 1]  # not over the end of a text
                    for i in np.flatnonzero(np.bincount(text_of[whole], minlength=len(group))):
                        own[i] += _windows_of(made, hit[whole & (text_of == i)], hashes, plain, size, int(made.first[i]))
            out += own
        return pa.array(out, _ARROW_WINDOWS)

    probe = docs.select(F.col(doc_id).alias("doc_id"), candidates(text).alias("windows"))
    probe = probe.where(F.size("windows") > 0).select("doc_id", F.inline("windows")).drop("plain")
    probe = probe.withColumnsRenamed({"position": "at", "slots": "doc_slots"})
    matched = probe.join(item_side, "hash").where(F.size("slots") == F.size("doc_slots"))
    # Windows of one passage lie at one distance between document and item.
    passage = ["doc_id", "item_id", "n_windows", "n_templates", (F.col("at") - F.col("position")).alias("shift")]
    runs = matched.groupBy(*passage).agg(F.collect_set(F.struct("position", "plain", "slots", "doc_slots")).alias("windows"))
    enough = F.size(F.array_distinct("windows.position")) >= F.least(F.lit(min_windows), "n_windows", F.greatest(F.lit(1), "n_templates"))

    @F.udf("n_matched int, changed_slots int")
    def judged(windows, n_windows, n_templates):
        return judge_passage(windows, n_windows, n_templates, min_windows)

    found = runs.where(enough).select("doc_id", "item_id", "n_windows", judged("windows", "n_windows", "n_templates").alias("judged"))
    found = found.where(F.col("judged").isNotNull()).select("doc_id", "item_id", "n_windows", "judged.*")
    best = F.max(F.struct("n_matched", (-F.col("changed_slots")).alias("same"))).alias("best")
    return found.groupBy("doc_id", "item_id", "n_windows").agg(best).select(
        "doc_id",
        "item_id",
        F.col("best.n_matched").alias("n_windows"),
        (F.col("best.n_matched") / F.col("n_windows")).alias("coverage"),
        (-F.col("best.same")).alias("changed_slots"),
    )


def remove_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    A row is judged by its text alone, so rows with a missing or shared id are
    treated like any other.  Rows without a text stay.
    """
    digest = F.sha2(F.col(text).cast("binary"), 256)
    found = leaked_items(docs.select(digest.alias("doc_id"), text), items, text=text)
    return docs.join(found.select(F.col("doc_id").alias("__leaked")).distinct(), digest == F.col("__leaked"), "left_anti")


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items it holds."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
