"""Toxicity by weak supervision.

Many simple voters, word lists and patterns, each say whether a text looks toxic.
A label model learns from the votes on the whole corpus how reliable each voter
is, and how much voters repeat each other.  Its posterior labels train a linear
classifier, which scores the texts.

Labels help in two places: word beginnings that set labelled toxic texts apart
become a list of their own, which covers languages that the word lists lack, and
the votes on labelled texts keep the label model from taking another split of the corpus, such as its languages, for toxicity.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.text import chunks, utf8, words
from changeloom.session import read_table

SAMPLE_ROWS = 2500
VOCABULARY = 128
BEGINNINGS = range(3, 11)
ROUNDS = 30

# Offensive words by what they do, in English, German, French and Spanish; none is a plain word of another of these.
WORD_LISTS = {
    "insult": "idiot idiots moron morons imbecile stupid dumb fool loser losers clown jerk dimwit idiota idiotas estúpido imbécil tonto dummkopf blöd trottel depp"
    " idiote crétin abruti",
    "contempt": "pathetic worthless disgusting useless trash garbage scum filth vermin abschaum wertlos widerlich ekelhaft müll ordure minable déchet basura"
    " asqueroso patético escoria",
    "profanity": "fuck fucking fucked shit shitty bullshit bitch bastard asshole crap damn scheiße arschloch merde putain connard salope mierda puta cabrón",
    "threat": "kill murder strangle stab umbringen abstechen töten tuer crève matar muere",
    "hate": "subhuman savages parasites degenerate degenerates cockroach inferior untermensch parasiten sousmerde infrahumano",
}
# Words that speak to the reader.
_ADDRESS = frozenset("you your youre u ur du dich dein ihr tu toi vous ton votre tú usted eres".split())
_PATTERNS = ("addressed", "piled_up", "disguised", "shouted", "labelled")
VOTERS = (*WORD_LISTS, *_PATTERNS)
_BIT = {name: 1 << k for k, name in enumerate(VOTERS)}
_SPEAKS = 1 << 62

# Letters and what stands in for them make words; anything else parts them.
_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[128:] = np.arange(128, 256)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)
for _c in b"0134578@$":
    _PLAIN[_c] = _c
_DISGUISE = bytes.maketrans(b"0134578@$", b"oieastbas")
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True


def _plain(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes in lower case, accented Latin letters too, with white space for all that parts words."""
    found = _PLAIN[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1  # À to Þ are C3 80 to C3 9E, but for the sign ×
    capital = after[(data[after] <= 0x9E) & (data[after] != 0x97)]
    found[capital] += 32
    return found


@dataclass(frozen=True)
class Lexicon:
    """The votes of each known word, the telling beginnings of words, and the classifier's weights for both."""

    votes: dict[bytes, int]
    beginnings: dict[bytes, tuple[bytes, ...]]  # by their first three bytes
    weights: dict[bytes, float]

    def entry(self, word: bytes) -> bytes | None:
        """The listed word or beginning that a word matches."""
        if word in self.weights and word in self.votes:
            return word
        return next((b for b in self.beginnings.get(word[:3], ()) if word.startswith(b)), None)


def _listed() -> dict[bytes, int]:
    votes: dict[bytes, int] = defaultdict(int)
    for name, listed in WORD_LISTS.items():
        for word in listed.split():
            votes[word.encode()] |= _BIT[name]
    for word in _ADDRESS:
        votes[word.encode()] |= _SPEAKS
    return dict(votes)


def _read(word: bytes, lexicon: Lexicon) -> int:
    """A word's votes; one with digits or signs for letters counts as disguised."""
    votes = lexicon.votes
    found = votes.get(word, 0)
    if word[:3] in lexicon.beginnings and word.startswith(lexicon.beginnings[word[:3]]):
        found |= _BIT["labelled"]
    if not found and (clear := word.translate(_DISGUISE)) != word and votes.get(clear, 0) & ~_SPEAKS:
        return votes[clear] | _BIT["disguised"]
    return found


def read_texts(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Each text's votes as bits, and the sum of the weights of the entries that its words match."""
    data, starts = utf8(texts)
    found, at = words(_plain(data), starts)
    coded = found.dictionary_encode()
    distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    marks = np.fromiter((_read(w, lexicon) for w in distinct), np.int64, len(distinct))
    entries = {k: lexicon.entry(distinct[k]) for k in np.flatnonzero(marks).tolist()}
    place = {e: k + 1 for k, e in enumerate(dict.fromkeys(e for e in entries.values() if e))}
    weights = np.array([0.0, *(lexicon.weights.get(e, 0.0) for e in place)])
    entry = np.zeros(len(distinct), np.int64)
    for k, e in entries.items():
        entry[k] = place.get(e, 0)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    votes = np.zeros(len(texts), np.int64)

    own = marks[codes] if len(codes) else np.zeros(0, np.int64)
    where = np.flatnonzero(own)
    bad = where[own[where] & ~_SPEAKS != 0]
    np.bitwise_or.at(votes, owner[bad], own[bad] & ~_SPEAKS)
    votes[np.bincount(owner[bad], minlength=len(texts)) >= 3] |= _BIT["piled_up"]
    speaks = where[own[where] & _SPEAKS != 0]
    for step in (-3, -2, -1, 1, 2, 3):
        near = speaks + step
        inside = (near >= 0) & (near < len(own))
        met, to = speaks[inside], near[inside]
        hit = (owner[met] == owner[to]) & (own[to] & ~_SPEAKS != 0)
        votes[owner[met[hit]]] |= _BIT["addressed"]

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[starts])

    shouted = (per_text(_CAPITAL[data]) * 2 > np.diff(starts)) & (per_text(data == 33) >= 3)
    votes[shouted] |= _BIT["shouted"]

    once = np.unique(owner[where] * len(weights) + entry[codes[where]])
    total = np.bincount(once // len(weights), weights[once % len(weights)], len(texts)) if len(once) else np.zeros(len(texts))
    return votes, total


def _split(text: str) -> list[bytes]:
    return bytes(_plain(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))).split()


def telling_beginnings(toxic: Sequence[str], clean: Sequence[str], most: int = VOCABULARY, lift: float = 10.0) -> list[str]:
    """Beginnings of words that are far more common in toxic texts than in clean ones.

    They must follow at least five different words there: what only copies of
    one text repeat says nothing about toxicity.  Of beginnings that extend each
    other the most telling one is taken, the longer if they tell the same.
    """

    def starts(found: list[bytes]) -> set[str]:
        return {word[:k] for word in {w.decode("utf-8", "replace") for w in found} for k in BEGINNINGS if len(word) >= k}

    bad = Counter(b for text in toxic for b in starts(_split(text)))
    bad = Counter({b: n for b, n in bad.items() if n >= 5})
    good: Counter[str] = Counter()
    for text in clean:
        good.update(starts(_split(text)) & bad.keys())
    scale = (len(clean) + 1) / (len(toxic) + 1)
    rates = {b: n * scale / (good[b] + 1) for b, n in bad.items()}
    telling = {b for b, rate in rates.items() if rate >= lift}
    before: dict[str, set[bytes]] = defaultdict(set)
    for found in map(_split, toxic):
        for a, b in zip(found, found[1:], strict=False):
            word = b.decode("utf-8", "replace")
            for k in BEGINNINGS:
                if word[:k] in telling:
                    before[word[:k]].add(a)
    taken: list[str] = []
    for b in sorted(telling, key=lambda b: (-bad[b] * np.log(rates[b]), -len(b), b)):
        if len(taken) < most and len(before[b]) >= 5 and 2 * len(before[b]) >= bad[b] and not any(b.startswith(t) or t.startswith(b) for t in taken):
            taken.append(b)
    return taken


def label_model(patterns: np.ndarray, counts: np.ndarray, toxic: np.ndarray, clean: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The probability that texts with each vote pattern are toxic.

    ``patterns`` has a row of votes for each distinct pattern and ``counts`` its
    texts.  Expectation maximisation estimates how often each voter speaks up
    on either class, where the votes on labelled texts, ``toxic`` and ``clean``,
    count as much as all others.  Voters that agree beyond what the class explains share
    their weight, as they say one thing together.
    """
    share = counts / counts.sum()
    belief = np.where(patterns.sum(axis=1) >= 2, 0.9, np.where(patterns.any(axis=1), 0.5, 0.01))
    weight = np.ones(patterns.shape[1])
    for _ in range(rounds):
        prior = float(np.clip(share @ belief, 1e-4, 0.5))
        rates = []
        for own, known in ((belief, toxic), (1 - belief, clean)):
            mass = share * own
            rate = (mass @ patterns + 1e-6) / (mass.sum() + 2e-6)
            rates.append(np.clip((rate + known.mean(axis=0)) / 2 if len(known) else rate, 1e-5, 1 - 1e-5))
        rest = patterns - np.outer(belief, rates[0]) - np.outer(1 - belief, rates[1])
        cov = (rest * share[:, None]).T @ rest
        spread = np.sqrt(np.diag(cov)) + 1e-9
        weight = 1 / np.maximum(1, np.clip(cov / np.outer(spread, spread), 0, 1).sum(axis=1))
        # A voter that speaks up more on clean texts has no say.
        gain = np.maximum(np.log(rates[0] / rates[1]), 0)
        loss = np.minimum(np.log((1 - rates[0]) / (1 - rates[1])), 0)
        odds = np.log(prior / (1 - prior)) + (patterns * gain + (1 - patterns) * loss) @ weight
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 15) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the constant last (Newton's method)."""
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - target) + ridge @ w)
    return w


def _bits(votes: np.ndarray) -> np.ndarray:
    return (np.asarray(votes, np.int64)[:, None] >> np.arange(len(VOTERS)) & 1).astype(float)


def _voted(lexicon: Lexicon) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many texts of a task have each vote pattern."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for part in chunks(batches):
            counts.update(read_texts(part["text"], lexicon)[0].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], ["votes", "n"])

    return run


def _scored(lexicon: Lexicon, of_votes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            votes, total = read_texts(part["text"], lexicon)
            odds = _bits(votes) @ of_votes[:-1] + of_votes[-1] + total
            score = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(score), pa.array(votes)], ["id", "score", "votes"])

    return run


def sampled(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], list[str]]:
    """Toxic and clean texts, about ``rows`` of each at most, drawn by their hash; equal texts count once.

    This bounds what the classifier is fitted on, whatever the number of labels.
    """
    known = labelled.filter("text is not null and toxic is not null").select("text", "toxic", F.pmod(F.xxhash64("text"), F.lit(1 << 20)).alias("draw"))
    sizes = dict(known.groupBy("toxic").count().collect())
    drawn = F.lit(False)
    for kind, count in sizes.items():
        drawn = drawn | ((F.col("toxic") == kind) & (F.col("draw") < int((1 << 20) * min(1.0, rows / count))))
    found = sorted({(r.toxic, r.text) for r in known.filter(drawn).select("toxic", "text").collect()})
    return [t for kind, t in found if kind == 1], [t for kind, t in found if kind == 0]


def toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` from 0 to 1 and the ``votes`` for every text.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1) of the rows to learn from,
    and may be empty.  Null texts count as empty and get the score of a text
    without any vote.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    toxic, clean = sampled(labelled)
    told = telling_beginnings(toxic, clean)
    beginnings: dict[bytes, tuple[bytes, ...]] = {}
    for b in sorted(map(str.encode, told)):
        beginnings[b[:3]] = (*beginnings.get(b[:3], ()), b)
    listed = [w.encode() for w in sorted({*told, *(w for words in WORD_LISTS.values() for w in words.split())})]
    place = {w: k for k, w in enumerate(listed)}
    lexicon = Lexicon(_listed(), beginnings, dict.fromkeys(listed, 0.0))
    patterns = plain.select("text").mapInArrow(_voted(lexicon), "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    if not patterns:
        return plain.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("votes"))

    sample = toxic + clean
    votes, _ = read_texts(pa.array(sample, pa.string()), lexicon)
    seen, counts = (np.array([r[c] for r in patterns], np.int64) for c in ("votes", "n"))
    found = label_model(_bits(seen), counts.astype(float), _bits(votes[: len(toxic)]), _bits(votes[len(toxic) :]))
    belief = dict(zip(seen.tolist(), found.tolist(), strict=True))

    # Each entry of the lists is a feature beside the votes, so it can weigh more or less than its list.
    features = np.zeros((len(sample), len(listed)))
    for row, text in enumerate(sample):
        for entry in {lexicon.entry(word) for word in set(_split(text))} - {None}:
            features[row, place[entry]] = 1
    # Every pattern of the corpus is a training row too: all voters are known to the classifier.
    x = np.vstack([np.hstack([features, _bits(votes)]), np.hstack([np.zeros((len(seen), len(listed))), _bits(seen)])])
    weights = fit_linear(x, np.array([belief.get(int(v), 0.0) for v in (*votes, *seen)]))
    ready = Lexicon(lexicon.votes, beginnings, {w: float(weights[k]) for w, k in place.items()})
    return plain.mapInArrow(_scored(ready, weights[len(listed) :]), f"id {kind}, score double, votes long").withColumnRenamed("id", id_col)


def _fold(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % 5


def run_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").filter(_fold("doc_id") != 0).select("doc_id", "toxic")
    scored = toxicity(docs, docs.select("doc_id", "text").join(labels, "doc_id"))
    return scored.select("doc_id", (_fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "votes")
