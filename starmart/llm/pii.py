"""Find personal data with strict patterns and a semi-Markov conditional random field.

Four kinds are matched by fixed patterns: email, ip, card and phone.  The
model then looks for what the patterns miss, such as national phone numbers,
masked e-mail addresses, identity numbers and bank accounts.  It scores whole
candidate spans (how the digits are grouped, check digits, the words before
them) and picks boundaries and kinds together with a dynamic programme over
segments of bounded length.  Its weights are learned from sentences that this
module makes up.  Spans that touch a pattern's span are left out.

Offsets count characters, the end is exclusive.  Null and empty texts hold no
spans.
"""

from __future__ import annotations

import math
import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import groups, read_table

#: Kinds found by patterns, then those that only the model finds.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "id", "account")

Span = tuple[str, int, int]

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive, and from the start of a run of digits: a failed match costs one pass over the run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_DIGIT = re.compile(r"[0-9]")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        # What lies before this mark can't be part of a later address.
        free = domain.end() if domain else at + 1
        if domain:
            found.append(("email", start, free))
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four pattern kinds, by start and then kind."""
    found = _emails(text)
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# --- the model ---------------------------------------------------------------

#: Longest candidate, in tokens.
MAX_TOKENS = 14
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")
# Anything the model can mark holds one of these: seven digits with short gaps, or a masked at sign.
_MANY_DIGITS = re.compile(r"[0-9](?:[^0-9\n]{0,3}+[0-9]){6}")
_MASKED_AT = re.compile(r"[(\[][aA][tT][)\]]")
_BEFORE, _AFTER = 48, 64
_SLOTS = 1 << 14


@dataclass(frozen=True)
class Candidate:
    """Tokens ``first`` to ``last`` (exclusive) as one span, with the slots of its features."""

    first: int
    last: int
    slots: tuple[int, ...]


def _slot(name: str) -> int:
    h = 2166136261
    for c in name:
        h = ((h ^ ord(c)) * 16777619) & 0xFFFFFFFF
    return (h ^ (h >> 15)) % _SLOTS


def _token_shape(token: str) -> str:
    """Digits by their number, "at" and "dot" as they are, other letters as one a, marks as they are."""
    low = token.lower()
    return low if low in ("at", "dot") else re.sub("[A-Za-z]+", "a", re.sub("[0-9]+", lambda m: str(len(m[0])), token))


_AT = re.compile(r" ?[(\[]at[)\]] ?")
_GROUP = re.compile("[0-9]+")
_PART_OF_NUMBER = re.compile("[0-9]*[A-Z]{0,4}[0-9]*|[-+().,/:]")


def _span_slots(text: str, start: int, end: int, shape: str, cues: list[str]) -> tuple[int, ...]:
    """Features of a whole span: its shape, its parts, check digits, edges and the words before it.

    The exact shape is one feature of several, so a span of a shape that
    training never showed is judged by the others.
    """
    digits = _digits(text[start:end])
    masked = _AT.split(shape)
    if len(masked) > 1:
        names = [f"name {masked[0] if len(masked[0]) < 4 else _GROUP.sub('', masked[0])}", f"host {masked[-1]}", f"masks {len(masked)}"]
    else:
        marks = "".join(sorted(set(_GROUP.sub("", shape))))
        names = [f"shape {shape}", f"digits {len(digits)} {marks}", f"groups {len(_GROUP.findall(shape))} {marks}", f"start {_token_shape(text[start : start + 4])}"]
        names += [f"cue {cue} {part}" for cue in cues for part in (f"shape {shape}", f"digits {len(digits)}")]
    names += [
        "bias",
        f"glued {start > 0 and not text[start - 1].isspace()} {end < len(text) and text[end] not in ' \n.,;:!?)'}",
        f"more {text[max(0, start - 2) : start].strip()[-1:].isdigit()} {text[end : end + 2].strip(' .,-/')[:1].isdigit()}",
        f"check {12 <= len(digits) <= 19 and luhn(digits)} {len(digits) >= 12}",
        *(f"cue {cue}" for cue in cues),
    ]
    return tuple(_slot(name) for name in names)


def candidates(text: str) -> tuple[list[tuple[int, int]], list[Candidate]]:
    """Tokens of a text, and the spans of them that could be personal data.

    A span has seven digits or a masked at sign.  Without one, its letters are
    groups of at most four capitals, as in account numbers.
    """
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    shape_of = [_token_shape(text[a:b]) for a, b in tokens]
    n_digits = [len(_digits(text[a:b])) for a, b in tokens]
    wordy = [not _PART_OF_NUMBER.fullmatch(text, a, b) for a, b in tokens]
    mask_at = [i for i in range(1, len(tokens)) if shape_of[i] == "at" and shape_of[i - 1] in ("(", "[")]
    found = []
    for first, (start, _) in enumerate(tokens):
        near = any(first < at < first + MAX_TOKENS for at in mask_at)
        if not (text[start].isalnum() or text[start] in "+(") or wordy[first] and not near:
            continue
        shape, digits, masked, words, stop = "", 0, False, False, start
        for last in range(first, min(len(tokens), first + MAX_TOKENS)):
            begin, end = tokens[last]
            digits += n_digits[last]
            words |= wordy[last]
            if digits > 34 or begin - stop > 1 or begin > stop and text[stop] == "\n" or words and not near:
                break
            masked |= last in mask_at and last > first + 1
            shape, stop = shape + text[stop:begin] + shape_of[last], end
            if (masked or digits >= 7 and not words) and text[end - 1].isalnum():
                cues = [w.lower() for a, b in tokens[max(0, first - 4) : first] if (w := text[a:b]).isalpha()]
                found.append(Candidate(first, last + 1, _span_slots(text, start, end, shape, cues)))
    return tokens, found


@dataclass(frozen=True)
class SpanModel:
    """A weight for each kind and feature slot; a token outside all spans scores zero."""

    weights: np.ndarray

    def scores(self, found: list[Candidate]) -> list[list[float]]:
        return [self.weights[:, list(c.slots)].sum(axis=1).tolist() for c in found]

    def best(self, n_tokens: int, found: list[Candidate]) -> list[tuple[int, int, int]]:
        """The segmentation of highest score: first token, last token (exclusive), kind."""
        ending: dict[int, list[tuple[int, int, float]]] = {}
        for c, own in zip(found, self.scores(found)):
            kind = max(range(len(own)), key=own.__getitem__)
            ending.setdefault(c.last, []).append((c.first, kind, own[kind]))
        total, back = [0.0], [None]
        for at in range(1, n_tokens + 1):
            best, choice = total[-1], None
            for first, kind, score in ending.get(at, ()):
                if total[first] + score > best:
                    best, choice = total[first] + score, (first, at, kind)
            total.append(best)
            back.append(choice)
        chosen, at = [], n_tokens
        while at:
            if back[at]:
                chosen.append(back[at])
                at = back[at][0]
            else:
                at -= 1
        return chosen[::-1]

    def spans(self, text: str) -> list[Span]:
        """Spans that the model finds in a whole text."""
        out, free = [], 0
        for begin, end in _regions(text):
            tokens, found = candidates(text[begin:end])
            for first, last, kind in self.best(len(tokens), found) if found else ():
                start, stop = begin + tokens[first][0], begin + tokens[last - 1][1]
                if start >= free:
                    out.append((KINDS[kind], start, stop))
                    free = stop
        return out


def _regions(text: str) -> list[tuple[int, int]]:
    """The parts of a text that hold a trigger, with some characters around; close ones are joined."""
    hits = list(_MANY_DIGITS.finditer(text)) if _DIGIT.search(text) else []
    if "(" in text or "[" in text:
        hits = sorted([*hits, *_MASKED_AT.finditer(text)], key=lambda m: m.start())
    out: list[tuple[int, int]] = []
    for m in hits:
        begin, end = max(0, m.start() - _BEFORE), min(len(text), m.end() + _AFTER)
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((begin, end))
    return out


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def train(n_sentences: int = 1500, passes: int = 8, rate: float = 0.3, seed: int = 11) -> SpanModel:
    """Maximise the likelihood of the right segmentation of made-up sentences."""
    draw, data = random.Random(seed), []
    sentences = [_sentence(draw) for _ in range(n_sentences)]
    for text, gold in sentences:
        tokens, found = candidates(text)
        at = {(tokens[c.first][0], tokens[c.last - 1][1]): i for i, c in enumerate(found)}
        data.append((len(tokens), found, {at[s, e]: KINDS.index(k) for k, s, e in gold if (s, e) in at}))
    weights, squares = np.zeros((len(KINDS), _SLOTS)), np.full((len(KINDS), _SLOTS), 1e-6)
    for _ in range(passes):
        for n, found, gold in data:
            if not found:
                continue
            scores = SpanModel(weights).scores(found)
            whole = [_log_sum(s) for s in scores]
            ending, starting = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
            for c, w in zip(found, whole):
                ending[c.last].append((c.first, w))
                starting[c.first].append((c.last, w))
            ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
            for at in range(1, n + 1):
                ahead[at] = _log_sum([ahead[at - 1], *(ahead[first] + w for first, w in ending[at])])
            for at in range(n - 1, -1, -1):
                behind[at] = _log_sum([behind[at + 1], *(behind[last] + w for last, w in starting[at])])
            for i, (c, own) in enumerate(zip(found, scores)):
                share = np.exp(np.array(own) + ahead[c.first] + behind[c.last] - ahead[n])
                gradient = -share
                if i in gold:
                    gradient[gold[i]] += 1
                if np.abs(gradient).max() > 1e-3:
                    slots = list(c.slots)
                    squares[:, slots] += (gradient**2)[:, None]
                    weights[:, slots] += rate * gradient[:, None] / np.sqrt(squares[:, slots])
        weights *= 0.999
    return SpanModel(weights)


def _sentence(draw: random.Random) -> tuple[str, list[Span]]:
    """An invented sentence with its personal data, or with harmless figures that look like it."""
    number = lambda pattern: "".join(draw.choice("0123456789") if c == "#" else c for c in pattern)
    word = lambda: "".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8)))
    card = lambda: next(x for x in iter(lambda: number(draw.choice(("#### #### #### ####", "#" * 16, "####-####-####-####"))), "") if luhn(_digits(x)))
    kind = draw.choice((*KINDS, "none", "none", "none", "none", "none"))
    cue = ""
    if kind == "email":
        at, dot = draw.choice((("(at)", "."), ("[at]", "."), (" (at) ", " dot "), (" [at] ", " (dot) "), (" [at] ", " dot "), (" [at] ", "."), (" (at) ", ".")))
        name = draw.choice((word(), word(), f"{word()}.{word()}", f"{word()}_{word()}", f"{word()}-{word()}"))
        host = draw.choice((word(), word(), f"{word()}-{word()}", f"{word()}{dot}{word()}"))
        value = f"{name}{number(draw.choice(('', '', '#', '##', '####')))}{at}{host}{dot}{draw.choice(('com', 'org', 'net', 'de'))}"
    elif kind == "ip":
        value = ".".join(str(draw.randint(100, 255)) for _ in range(4))
    elif kind == "card":
        value, cue = card(), draw.choice(("card", "visa", "", ""))
    elif kind == "phone":
        value = number(draw.choice(("(###) ###-####", "###-###-####", "+# (###) ###-####", "###.###.####", "+## ### #######", "0## #######", "0### ######", "0## #### ####", "0#### ######", "0# ## ## ## ##")))
        cue = draw.choice(("phone", "call", "tel", "mobile")) if value[0] == "0" and draw.random() < 0.5 else draw.choice(("phone", "call", "", ""))
    elif kind == "id":
        value, cue = number("###-##-####"), draw.choice(("ssn", "id", "", ""))
    elif kind == "account":
        value = draw.choice(("DE", "FR", "ES", "GB")) + number(draw.choice(("## #### #### #### #### ##", "#" * 20, "## #### #### #### ####")))
        if draw.random() < 0.3:
            value = number("GB## ") + "".join(draw.choices("ABCDEFGHIKLMNOPRSTW", k=4)) + number(" #### #### #### ##")
        cue = draw.choice(("iban", "account", "", ""))
    else:
        patterns = "####-##-##|####-##-## ##:##|##/##/####|#,###,###|###,###,###|#######|##########|################|#### #### #### ####|#.#######|#-####-####-#|###-#-##-######-#|####-####|#### #### ####|+###############################|# # # # # # # # #|##.##.####|v#.##.####|##:##:##.###|#############|$#,###,###.##|a########|########ff|####/#####|#############-##############|####-##-## ##:##:##|########T######|ISBN ###-#-##-######-#|ISBN #############|################ ################|#### #### #### ####"
        value = next(x for x in iter(lambda: number(draw.choice(patterns.split("|"))), "") if len(_digits(x)) < 12 or not luhn(_digits(x)))
        cue = draw.choice(("isbn", "on", "part", "order", "of", "", ""))
    before = " ".join([*(word() for _ in range(draw.randint(0, 5))), *([cue + draw.choice(("", ":"))] if cue else [])])
    text = f"{before} " if before else ""
    start = len(text)
    text += value + draw.choice(("", ".", draw.choice((" ", ", ", ". ")) + " ".join(draw.choice((str.lower, str.lower, str.upper))(word()) for _ in range(4))))
    return text, [] if kind == "none" else [(kind, start, start + len(value))]


# --- over documents ----------------------------------------------------------


def find_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans: theirs and those the model adds."""
    base = pattern_spans(text)
    more = model.spans(text)
    if more and base:
        taken = {place for _, start, end in base for place in range(start, end)}
        more = [s for s in more if taken.isdisjoint(range(s[1], s[2]))]
    return base, sorted([*base, *more], key=lambda s: (s[1], KINDS.index(s[0]))) if more else base


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("from_pattern", pa.bool_())]))


def span_finder(model: SpanModel | None = None):
    """A column function from text to its spans: kind, start, end, from_pattern."""
    model = model or train()

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,from_pattern:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for group in groups(texts):
            for text in group:
                base, all_spans = find_spans(text, model)
                known = set(base)
                out.append([{"kind": k, "start": s, "end": e, "from_pattern": (k, s, e) in known} for k, s, e in all_spans])
        return pa.array(out, _SPANS)

    return spans


def mark_documents(docs: DataFrame, text: str = "text", model: SpanModel | None = None) -> DataFrame:
    """``docs`` with ``pii_spans``, the personal data in each whole text."""
    return docs.withColumn("pii_spans", span_finder(model)(F.col(text)))


def redact(docs: DataFrame, text: str = "text", model: SpanModel | None = None) -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets; of overlapping spans one mark stays.

    A column ``n_chars`` is kept in step with the text.  Null texts stay null.
    """
    marked = docs.withColumn("__spans", span_finder(model)(F.col(text)))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(state: Column, span: Column) -> Column:
        before = F.substring(F.col(text), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.concat(state["done"], before, mark).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = lambda state: F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, F.length(text)))
    clean = F.when(F.size("__spans") > 0, F.aggregate("__spans", start, replace, rest)).otherwise(F.col(text))
    out = marked.withColumn(text, clean).drop("__spans")
    if "n_chars" in out.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length(text).cast(docs.schema["n_chars"].dataType), "n_chars"))
    return out.select(docs.columns)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern kind, a digest of the patterns' spans, all spans."""
    marked = mark_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("pii_spans", lambda s: s["from_pattern"])
    counts = [_count(base, kind) for kind in PATTERN_KINDS]
    return marked.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("pii_spans")).alias("spans"))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
