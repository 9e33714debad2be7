"""Personal data in texts: known forms by patterns, others by a semi-Markov random field.

Patterns find e-mail and network addresses, card numbers that pass their checksum, and
international phone numbers. The model looks at the stretches of text around digits and @ signs. It
scores whole candidate spans by features of the span, such as its number of digits, its groups and
what stands before it, and chooses boundaries and kinds of all spans of a stretch together by
dynamic programming over spans of bounded length. It is trained on made-up stretches, which show
each kind in more forms than the patterns know, beside dates, amounts, versions and keys.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL, DOMAIN = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# Runs that can't begin a match are taken as a whole, so that no text takes quadratic time.
PATTERNS = {
    "email": re.compile(rf"{LOCAL}++(@{DOMAIN})?"),
    "ip": re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9]((?:[\x20-]?[0-9])+)"),
    "phone": re.compile(r"\+[0-9]([\x20().0-9-]+[0-9])"),
}
MARKS = r"[0-9@]"
SPANS = "array<struct<kind: string, start: int, end: int, known: boolean>>"

# A stretch is a run of words with digits or @ signs, from the first of these on, and what leads up to it.
STRETCH = re.compile(r"[0-9@]\S{0,80}(?:[^\S\n][^\s0-9@]{0,3}[0-9@]\S{0,80}){0,12}")
LEAD = re.compile(r"(?:[^\s0-9@]{1,20}[^\S\n]){0,2}[^\s0-9@]{0,40}\Z")
LEAD_LENGTH = 82
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s|.", re.DOTALL)
LONGEST_SPAN = 16
LABELS = ("none", *KINDS)
EXAMPLES = 500
ROUNDS = 12
STEP = 0.5
DECAY = 1e-3


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_checksum(number: str) -> bool:
    """The checksum of card numbers: every second digit from the right counts double."""
    doubled = (int(d) * 2 for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


VALID: dict[str, Callable[[str], bool]] = {
    "email": lambda found: True,
    "ip": lambda found: all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found.split("."))),
    "card": lambda found: 13 <= len(digits(found)) <= 19 and passes_checksum(digits(found)),
    "phone": lambda found: 9 <= len(digits(found)) <= 15,
}


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all known forms, in order of kind, then start."""
    return [
        (kind, m.start(), m.end())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for m in pattern.finditer(text)
        if m[1] and VALID[kind](m[0])
    ]


def span_features(text: str, start: int, end: int) -> list[str]:
    """What a span as a whole looks like, and its surroundings."""
    span, number = text[start:end], digits(text[start:end])
    groups = re.findall("[0-9]+", span)
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", "9", span))
    before, after = text[max(start - 1, 0) : start], text[end : end + 1]
    word = re.findall(r"[^\W\d_]+", text[:start])[-1:]
    found = [
        "any",
        f"digits {min(len(number), 20)}",
        f"groups {min(len(groups), 6)}",
        f"shape {shape[:12]}",
        f"separators {''.join(sorted(set(re.sub('[^ ().+@/:-]', '', span))))}",
        f"longest group {min(max(map(len, groups), default=0), 20)}",
        f"first {shape[:1]}",
        f"joined before {bool(before.strip()) and before not in '(\"<:,='}",
        f"joined after {after.isalnum() or after in tuple('@-/+')}",
        f"more digits {bool(re.match(r'[ .-]?[0-9]', text[end : end + 2])) or bool(re.search(r'[0-9][ .-]?$', text[max(start - 2, 0) : start]))}",
        f"word {word[0].lower()[:8] if word else ''}",
    ]
    if "@" in span:
        found.append(f"address {bool(re.fullmatch(rf'{LOCAL}+@{DOMAIN}', span))}")
    if len(groups) == 4:
        found.append(f"small groups {all(len(g) <= 3 and int(g) <= 255 for g in groups)}")
    if len(number) >= 13:
        found.append(f"checksum {passes_checksum(number)}")
    return found


class Stretch:
    """The candidate segments of a stretch: single tokens of no kind, and spans that may be data."""

    def __init__(self, text: str):
        self.places = [0, *(m.end() for m in TOKEN.finditer(text))]
        tokens = [text[a:b] for a, b in zip(self.places, self.places[1:])]
        self.size, self.segments = len(tokens), [(i, i + 1, []) for i in range(len(tokens))]
        for i, first in enumerate(tokens):
            if first.isspace() or not (first.isalnum() or first in "+("):
                continue
            for j in range(i + 1, min(i + LONGEST_SPAN, len(tokens)) + 1):
                if tokens[j - 1] == "\n":
                    break
                if tokens[j - 1].isalnum() and re.search(MARKS, "".join(tokens[i:j])):
                    self.segments.append((i, j, span_features(text, self.places[i], self.places[j])))
        self.begins, self.ends = (np.array([s[k] for s in self.segments], int) for k in (0, 1))
        self.by_end = [np.flatnonzero(self.ends == j) for j in range(self.size + 1)]
        self.by_begin = [np.flatnonzero(self.begins == i) for i in range(self.size + 1)]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(values.max(axis=axis), -1e30)
    with np.errstate(divide="ignore"):  # a label that no segment can have
        return top + np.log(np.exp(values - np.expand_dims(top, axis)).sum(axis=axis))


class SpanField:
    """Weights of span features for each kind, and of each kind after another.

    The probability of a way to cut a stretch into labelled segments is proportional to the
    exponential of the sum of its segments' weights.
    """

    def __init__(self):
        self.features: dict[str, int] = {}
        self.weights, self.after = np.zeros((1, len(LABELS))), np.zeros((len(LABELS), len(LABELS)))

    def scores(self, stretch: Stretch) -> np.ndarray:
        """One row per segment and one column per label; only single tokens can have no kind."""
        out = np.full((len(stretch.segments), len(LABELS)), -np.inf)
        out[: stretch.size, 0] = 0
        for k in range(stretch.size, len(out)):
            known = [self.features[f] for f in stretch.segments[k][2] if f in self.features]
            out[k, 1:] = self.weights[known].sum(axis=0)[1:]
        return out

    def fit(self, examples: list[tuple[str, list[tuple[str, int, int]]]]) -> SpanField:
        """Raise the likelihood of the marked spans (kind, start, end) step by step."""
        stretches = [Stretch(text) for text, _ in examples]
        for stretch in stretches:
            for *_, found in stretch.segments:
                for feature in found:
                    self.features.setdefault(feature, len(self.features))
        self.weights = np.zeros((len(self.features), len(LABELS)))
        seen, seen_after = np.full_like(self.weights, 1e-2), np.full_like(self.after, 1e-2)
        rows = [[np.array([self.features[f] for f in s[2]], int) for s in stretch.segments] for stretch in stretches]
        for _ in range(ROUNDS):
            for stretch, known, (_, spans) in zip(stretches, rows, examples):
                slope, slope_after = self._slopes(stretch, spans)
                change = np.zeros_like(self.weights)
                for k in range(stretch.size, len(known)):
                    change[known[k]] += slope[k]
                change -= DECAY * self.weights
                seen += change**2
                seen_after += slope_after**2
                self.weights += STEP * change / np.sqrt(seen)
                self.after += STEP * slope_after / np.sqrt(seen_after)
        return self

    def _slopes(self, stretch: Stretch, spans: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """For each segment and label, and each label after another: how often marked, less how often expected."""
        scores, n = self.scores(stretch), stretch.size
        forward, entry = np.full((n + 1, len(LABELS)), -np.inf), np.zeros((n + 1, len(LABELS)))
        backward, leave = np.zeros((n + 1, len(LABELS))), np.full((n + 1, len(LABELS)), -np.inf)
        for j in range(1, n + 1):
            own = stretch.by_end[j]
            forward[j] = _log_sum(scores[own] + entry[stretch.begins[own]], 0)
            entry[j] = _log_sum(forward[j][:, None] + self.after, 0)
        for i in range(n - 1, -1, -1):
            own = stretch.by_begin[i]
            leave[i] = _log_sum(scores[own] + backward[stretch.ends[own]], 0)
            backward[i] = _log_sum(leave[i][None, :] + self.after, 1)
        total = _log_sum(forward[n], 0)
        slope = -np.exp(scores + entry[stretch.begins] + backward[stretch.ends] - total)
        slope_after = -sum(np.exp(forward[i][:, None] + self.after + leave[i][None, :] - total) for i in range(1, n))
        marked, last, i = {(a, b): LABELS.index(kind) for kind, a, b in spans}, None, 0
        places = {(stretch.places[a], stretch.places[b]): k for k, (a, b, _) in enumerate(stretch.segments)}
        while i < n:
            start = stretch.places[i]
            span = next((s for s in marked if s[0] == start and s in places), None)
            k = places[span] if span else i
            if span and k < n:  # a single token has a second segment that can have a kind
                k = next(m for m in range(n, len(stretch.segments)) if stretch.segments[m][:2] == stretch.segments[k][:2])
            label = marked[span] if span else 0
            slope[k, label] += 1
            if last is not None:
                slope_after[last, label] += 1
            last, i = label, stretch.segments[k][1]
        return slope, slope_after

    def best(self, text: str) -> list[tuple[str, int, int]]:
        """The spans of the most probable way to cut the text."""
        stretch = Stretch(text)
        scores, n = self.scores(stretch), stretch.size
        value, back = np.full((n + 1, len(LABELS)), -np.inf), {}
        entry, come = np.zeros((n + 1, len(LABELS))), np.zeros((n + 1, len(LABELS)), int)
        for j in range(1, n + 1):
            own = stretch.by_end[j]
            found = scores[own] + entry[stretch.begins[own]]
            back[j], value[j] = own[found.argmax(axis=0)], found.max(axis=0)
            moves = value[j][:, None] + self.after
            entry[j], come[j] = moves.max(axis=0), moves.argmax(axis=0)
        spans, j, label = [], n, int(value[n].argmax())
        while j > 0:
            i, end, _ = stretch.segments[back[j][label]]
            if label:
                spans.append((LABELS[label], stretch.places[i], stretch.places[end]))
            j, label = i, int(come[i][label])
        return spans[::-1]


def made_up_examples(count: int = EXAMPLES, seed: int = 1) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Stretches with marked spans, drawn at random; no number or address in them is anyone's."""
    rng = random.Random(seed)

    def number(n: int) -> str:
        return str(rng.randint(1, 9)) + "".join(rng.choices("0123456789", k=n - 1))

    def word() -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(2, 9)))

    def card() -> str:
        gap = rng.choice(["", "", " ", "-"])
        return gap.join(number(4) for _ in range(4))

    def phone() -> str:
        country = rng.choice(["", "+", "+", "00"])
        gap = rng.choice([" ", "-", "."])
        area = rng.choice(["({})", "{}"]).format(number(3))
        return (country + number(rng.randint(1, 2)) + " " if country else "") + area + gap + number(3) + gap + number(4)

    def email() -> str:
        name = word() + rng.choice(["", ".", "_"]) + rng.choice([word(), number(2)])
        return f"{name}@{word()}{rng.choice(['', number(1)])}.{rng.choice(['', word() + '.'])}{rng.choice(['com', 'org', 'net'])}"

    def address() -> str:
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))

    def other() -> str:
        return rng.choice(
            [
                lambda: f"20{number(2)}-0{number(1)}-1{number(1)}",
                lambda: f"{number(1)}.{number(1)}",
                lambda: f"{number(1)}.{number(2)}.{number(1)}",
                lambda: f"{number(3)},{number(3)}.{number(2)}",
                lambda: number(rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 20, 24])),
                lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(20, 40))),
                lambda: f"{word()}{number(2)}",
                lambda: f"{number(2)}:{number(2)}",
                lambda: f"@{word()}",
                lambda: f"{number(4)}-{number(4)}",
                lambda: f"{number(3)} {number(3)}",
            ]
        )()

    makers = {"card": card, "phone": phone, "email": email, "ip": address}
    out = []
    for _ in range(count):
        text, spans = rng.choice(["", f"{word()} ", f"{word()} {word()} "]), []
        for _ in range(rng.randint(1, 2)):
            kind = rng.choice([*makers, "none", "none", "none"])
            made = makers.get(kind, other)()
            if kind != "none":
                spans.append((kind, len(text), len(text) + len(made)))
            text += made + rng.choice(["", ".", ",", "!!"]) + f" {word()} "
        out.append((text.strip(), spans))
    return out


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """The places and texts of all stretches; none overlaps another."""
    done = 0
    for m in STRETCH.finditer(text):
        near = max(m.start() - LEAD_LENGTH, done)
        start = near + LEAD.search(text[near : m.start()]).start()
        yield start, text[start : m.end()]
        done = m.end()


def all_spans(text: str, field: SpanField) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, known): the known forms, and what the model finds beside them."""
    known = known_spans(text)
    found = [(*span, True) for span in known]
    taken = sorted((a, b) for _, a, b in known)
    ends = [b for _, b in taken]
    for start, stretch in stretches(text):
        for kind, a, b in field.best(stretch):
            a, b = a + start, b + start
            near = np.searchsorted(ends, a, side="right") if ends else 0
            if not any(x < b and y > a for x, y in taken[max(near - 4, 0) : near + 4]):
                found.append((kind, a, b, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, field: SpanField | None = None) -> DataFrame:
    """doc_id and the ``spans`` of personal data of every text, as (kind, start, end, known).

    Places are code points, ends exclusive; spans are in order of KINDS, then start. ``known`` tells
    the forms that patterns find from what the model adds; the latter never overlap the former.
    Every row gives a row, repeated ones too; null and empty texts have no spans, an empty table
    gives an empty one, and other columns are ignored. Without a ``field``, one is trained.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field or SpanField().fit(made_up_examples()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("")
            spans = [[] for _ in range(len(texts))]
            for i in np.flatnonzero(pc.match_substring_regex(texts, MARKS).to_numpy(zero_copy_only=False)):
                spans[i] = [dict(zip(("kind", "start", "end", "known"), s)) for s in all_spans(texts[i].as_py(), shared.value)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
