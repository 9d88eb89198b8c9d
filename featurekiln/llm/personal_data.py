"""Personal data in texts: exact patterns plus a semi-Markov CRF.

The patterns find e-mail and IP addresses, card and phone numbers in their
plain forms. The model adds other spellings (``jo (at) site dot org``, phone
numbers without a country code, cards split by dots). It scores whole
candidate spans, not single words, and a dynamic programme over spans of
bounded length chooses the boundaries and kinds that fit best together.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, found from each @ in one pass."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """The plain forms of personal data: (kind, start, end), by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


# --- the model -------------------------------------------------------------

_MAX_WORDS, _MAX_CHARS = 7, 80
_PART = 5_000  # words of a long run that are held at once
_SEED = re.compile(r"[0-9@]|[(\[]at[)\]]")
_WORD = re.compile(r"\S+")
_GAP = re.compile(r"\s")
_OPEN, _CLOSE = "\"'<[{,;:", "\"'>]},;:.!?"
_CUES = {
    "email": {"email", "e-mail", "mail", "contact", "write"},
    "ip": {"ip", "host", "address", "server"},
    "card": {"card", "visa", "mastercard", "credit"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "cell"},
}


def span_features(span: str, cue: str) -> list[str]:
    """What the model sees of a whole candidate span and the word before it."""
    digits = _NOT_DIGIT.sub("", span)
    shape = re.sub(r"[0-9]+", lambda m: "9" * min(len(m.group()), 5), re.sub(r"[^\W\d_]+", "a", span))
    out = [f"digits {len(digits)}", f"shape {shape[:24]}", f"words {len(span.split())}"]
    lowered = span.lower()
    if "@" in span or "(at)" in lowered or "[at]" in lowered:
        dotted = re.search(r"(\.|\bdot\b)\W*[a-z]{2,}$", lowered) is not None
        out.append("address" if dotted and re.match(r"[\w.%+-]+\s*(@|[(\[]at)", lowered) else "odd at")
    if re.search(r"[^\W\d_]", span):
        out.append("letters")
    if 16 <= len(digits) <= 19:
        out.append("luhn" if passes_luhn(digits) else "no luhn")
    parts = re.split(r"[^0-9]+", span.strip("()+ "))
    if "letters" not in out and len(parts) == 4 and all(p and len(p) <= 3 and int(p) <= 255 for p in parts):
        out.append("octets")
    if re.fullmatch(r"(\+?\d{1,3}[ .-]?)?(\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}", span):
        out.append("dialled")
    return out + [f"cue {kind}" for kind, words in _CUES.items() if cue in words]


def _segments(text: str, words: list[tuple[int, int]], first: int = 0) -> dict[int, list[tuple[int, int, int, list[str]]]]:
    """By its last word, every span from word ``first`` on that could be
    personal data: (first word, start, end, features). Others are never
    labelled."""
    found = defaultdict(list)
    for i in range(first, len(words)):
        start, first_end = words[i]
        while start < first_end - 1 and text[start] in _OPEN:
            start += 1
        cue = text[words[i - 1][0] : words[i - 1][1]].lower().strip(_OPEN + _CLOSE) if i else ""
        for j in range(i, min(i + _MAX_WORDS, len(words))):
            end = words[j][1]
            if end - start > _MAX_CHARS:
                break
            while end > start + 1 and text[end - 1] in _CLOSE:
                end -= 1
            span = text[start:end]
            digits = len(_NOT_DIGIT.sub("", span))
            if digits > 19 and "@" not in span:
                break
            if digits >= 7 or _SEED.search(span) and re.search(r"@|[(\[]at[)\]]", span):
                found[j].append((i, start, end, span_features(span, cue)))
    return found


Weights = dict[tuple[str, str], float]


def _score(weights: Weights, kind: str, features: list[str]) -> float:
    return weights.get((kind, ""), 0.0) + sum(weights.get((kind, f), 0.0) for f in features)


def best_spans(text: str, words: list[tuple[int, int]], weights: Weights, first: int = 0, more: bool = False) -> tuple[list[Span], int]:
    """The most likely segmentation from word ``first`` on: a word outside any
    span scores 0. Returns the spans and the number of words they settle: all,
    or if ``more`` words follow, those that no later word can change."""
    segments, best, back = _segments(text, words, first), [0.0] * (first + 1), [None] * (first + 1)
    for j in range(first, len(words)):
        top, how = best[j], None
        for i, start, end, features in segments.get(j, ()):
            for kind in KINDS:
                if (score := best[i] + _score(weights, kind, features)) > top:
                    top, how = score, (i, (kind, start, end))
        best.append(top)
        back.append(how)
    before = lambda j: back[j][0] if back[j] else j - 1
    # A later span starts after one of the last words. Where the best ways to
    # all of these meet, the words before are settled.
    ways = set(range(max(first, len(words) - _MAX_WORDS + 1), len(words) + 1)) if more else {len(words)}
    while len(ways) > 1:
        ways.add(before(last := max(ways)))
        ways.remove(last)
    settled = j = ways.pop()
    found = []
    while j > first:
        if back[j]:
            found.append(back[j][1])
        j = before(j)
    return found[::-1], settled


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _expected(text: str, words: list[tuple[int, int]], weights: Weights) -> Iterator[tuple[Span, list[str], float]]:
    """The probability of every candidate span under the model."""
    segments, n = _segments(text, words), len(words)
    scored = {j: [(i, k, s, e, f, _score(weights, k, f)) for i, s, e, f in seg for k in KINDS] for j, seg in segments.items()}
    left = [0.0]
    for j in range(n):
        left.append(_log_sum([left[j]] + [left[i] + w for i, *_, w in scored.get(j, ())]))
    leaving = defaultdict(list)
    for j, rows in scored.items():
        for i, *_, w in rows:
            leaving[i].append((j + 1, w))
    right = [0.0] * (n + 1)
    for i in range(n - 1, -1, -1):
        right[i] = _log_sum([right[i + 1]] + [w + right[j] for j, w in leaving[i]])
    for j, rows in scored.items():
        for i, kind, start, end, features, w in rows:
            yield (kind, start, end), features, math.exp(left[i] + w + right[j + 1] - left[n])


def made_up_examples(count: int = 240, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Made-up labelled snippets: personal data in many spellings, and
    numbers that are none (versions, dates, prices, codes)."""
    draw = random.Random(seed)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("abcdefghilmnoprstuv") for _ in range(draw.randint(2, 9)))

    def card(valid: bool = True) -> str:
        body = "4" + number(14)
        digits = next(body + c for c in "0123456789" if passes_luhn(body + c) == valid)
        return draw.choice(["", " ", "-", "."]).join(digits[k : k + 4] for k in (0, 4, 8, 12))

    def email() -> str:
        at, dot = draw.choice([("@", "."), ("@", "."), (" (at) ", "."), (" [at] ", " dot "), (" (at) ", " dot ")])
        ending = draw.choice(["com", "org", "net", "de", f"co{dot}uk", f"com{dot}au"])
        return word() + draw.choice(["", ".", "_"]) + word() + at + word() + dot + ending

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return draw.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+1 ({a}) {b}-{c}", f"+44 {a} {b} {c}"])

    make = {
        "email": email,
        "ip": lambda: draw.choice([".", ".", " . "]).join(str(draw.randint(1, 255)) for _ in range(4)),
        "card": card,
        "phone": phone,
    }
    others = (
        lambda: f"{number(1)}.{number(1)}.{number(2)}",
        lambda: f"20{number(2)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}",
        lambda: f"20{number(2)}-{draw.randint(10, 12)}-{draw.randint(10, 28)} {draw.randint(10, 23)}:{number(2)}:{number(2)}",
        lambda: number(draw.randint(1, 15)),
        lambda: " ".join(number(draw.randint(1, 6)) for _ in range(draw.randint(2, 6))),
        lambda: f"{number(3)},{number(3)},{number(3)}",
        lambda: "".join(draw.choice("0123456789abcdef") for _ in range(32)),
        lambda: card(valid=False),
        lambda: f"@{word()}",
        lambda: f"{word()} @ {number(2)}",
        lambda: f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
    )
    out = []
    for _ in range(count):
        text, spans = word(), []
        for _ in range(draw.randint(1, 2)):
            kind = draw.choice(KINDS) if draw.random() < 0.5 else None
            cue = draw.choice(sorted(_CUES[kind])) if kind and draw.random() < 0.4 else word()
            value = make[kind]() if kind else draw.choice(others)()
            text += f" {cue} "
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + draw.choice(["", ".", ","]) + " " + word()
        out.append((text, spans))
    return out


@cache
def trained_weights(rounds: int = 12, rate: float = 0.3, decay: float = 0.002) -> Weights:
    """Fit the model to the made-up examples by gradient ascent on the
    conditional likelihood; the same weights on every machine."""
    weights: Weights = defaultdict(float)
    examples = [(text, [m.span() for m in _WORD.finditer(text)], set(spans)) for text, spans in made_up_examples()]
    for text, words, _ in examples:
        for _, _, _, features in (row for rows in _segments(text, words).values() for row in rows):
            for kind in KINDS:
                weights[kind, ""] = -3.0
                for feature in features:
                    weights[kind, feature] += 0.0
    for _ in range(rounds):
        for text, words, truth in examples:
            for span, features, chance in list(_expected(text, words, weights)):
                step = rate * ((span in truth) - chance)
                if abs(step) > 1e-4:
                    for feature in ("", *features):
                        weights[span[0], feature] += step - rate * decay * weights[span[0], feature]
    return dict(weights)


def _islands(text: str) -> Iterator[tuple[list[tuple[int, int]], bool]]:
    """Runs of words around digits and at signs, with ``_MAX_WORDS`` whole words
    on both sides. A span needs one of these and has no more words, so words
    further away are outside of any span whatever the model says. Long runs
    come in parts; the flag tells whether the run goes on in the next one."""
    free, run, seed = 0, [], _SEED.search(text)
    while seed:
        end = _GAP.search(text, seed.end())
        end = end.start() if end else len(text)
        passed = (m.span() for m in _WORD.finditer(text, free, end))
        if run:
            run += islice(passed, _MAX_WORDS)
        near = deque(passed, _MAX_WORDS + 1)
        if run and (len(near) > _MAX_WORDS or len(run) > _PART):
            yield run, len(near) <= _MAX_WORDS
            run = []
        run += near
        free, seed = end, _SEED.search(text, end)
    if run:
        yield run + [m.span() for m in islice(_WORD.finditer(text, free), _MAX_WORDS)], False


def model_spans(text: str, weights: Weights) -> Iterator[Span]:
    """The spans of the most likely segmentation of the whole text."""
    held, first = [], 0
    for words, more in _islands(text):
        held += words
        found, settled = best_spans(text, held, weights, first, more)
        yield from found
        # The last settled word stays, as the next span's cue.
        held, first = (held[max(settled - 1, 0) :], min(settled, 1)) if more else ([], 0)


def personal_spans(text: str | None, weights: Weights) -> tuple[list[Span], list[Span]]:
    """(pattern spans, all spans): the model adds spans, it never removes one."""
    if not text:
        return [], []
    base = pattern_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    added, at = [], 0
    for span in model_spans(text, weights):
        while at < len(taken) and taken[at][1] <= span[1]:
            at += 1
        if at == len(taken) or taken[at][0] >= span[2]:
            added.append(span)
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The spans of personal data in every whole text.

    Returns one row per row of ``docs``: doc_id, and the arrays ``found``
    (pattern spans) and ``spans`` (with those of the model) of structs (kind,
    start, end), in code points, end exclusive, by kind, then start. Null and
    empty texts have empty arrays.
    """
    weights = trained_weights()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [personal_spans(x.as_py(), weights) for x in batch["text"]]
            columns = [batch["doc_id"], *(pa.array([named(b[k]) for b in both], kind) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "found", "spans"])

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"doc_id long, found {spans}, spans {spans}")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[EMAIL]``.

    All columns stay; ``n_chars`` is brought up to date where there is one.
    Overlapping spans are replaced as one, named by the first.
    """
    weights = trained_weights()

    def clean(text: str | None) -> str | None:
        parts, free = [], 0
        for kind, start, end in sorted(personal_spans(text, weights)[1], key=lambda s: (s[1], -s[2])):
            if start >= free:
                parts += [text[free:start], f"[{kind.upper()}]"]
            free = max(free, end)
        return "".join([*parts, text[free:]]) if parts else text

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([clean(x.as_py()) for x in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    done = docs.mapInArrow(rows, docs.schema)
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of the plain forms, a digest of where they stand, and all spans."""
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id", *map(count, KINDS), F.sha2(_listed("found"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )
