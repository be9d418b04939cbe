import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from changeloom.llm.language import identify, learn_model, sample_texts
from changeloom.llm.mixing import mixed_documents
from changeloom.llm.personal import find, personal_data
from changeloom.llm.quality import quality_rules
from changeloom.llm.toxicity import Lexicon, _listed, read_texts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPOKEN = {
    "en": "the and of to in that was with for this have from they which their would there about other people",
    "de": "der und die das nicht mit sich auf für ist dem eine auch nach wird werden haben über schon unter",
}


def sentence(seed, words, count=40):
    draw = random.Random(seed)
    return " ".join(draw.choice(words.split()) for _ in range(count))


def plain_counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_a_plain_count(docs):
    for row in quality_rules(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        counts = plain_counts(row.text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)


def test_quality_rejects_text_unlike_its_group(spark):
    usual = [(k, sentence(k, SPOKEN["en"], 60), "en", "a") for k in range(80)]
    odd = [(1000, " ".join("$$##&&" + w for w in sentence(1, SPOKEN["en"], 60).split()), "en", "a")]
    kept = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(usual + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert kept.pop(1000) is False
    assert all(kept.values())


def test_quality_rejects_symbols_between_words(spark):
    """Made-up junk with a bar after every second word, among usual texts of many lengths."""
    usual = [(k, sentence(k, SPOKEN["en"], 30 + k * 7 % 300) + " &" * (k % 9 == 0), "en", "a") for k in range(200)]
    words = [sentence(k, SPOKEN["en"], 60 + k * 20).split() for k in range(8)]
    barred = [(1000 + k, " ".join(w + " |" * (i % 2) for i, w in enumerate(own)), "en", "a") for k, own in enumerate(words)]
    table = spark.createDataFrame(usual + barred, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules(table).filter("not kept").collect()} == {k for k, *_ in barred}


def test_languages_are_told_apart_on_held_out_text(spark):
    rows = [(k, sentence(k, SPOKEN[lang]), lang) for k, lang in enumerate(["en", "de"] * 40)]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 + 3", "de"), (902, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify(table, learn_model(sample_texts(table.filter("doc_id < 40")))).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows)
    assert {found[k].lang_pred for k in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_samples_come_from_all_of_a_text_and_copies_count_once(spark):
    texts = ["start " * 200 + f"other{k} " * 2000 for k in range(20)]
    rows = [(k, t, "en") for k, t in enumerate(texts + texts[:1] * 300)]
    samples = sample_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["en"]
    assert len(samples) == len(set(samples)) <= 20
    assert sum("other" in s for s in samples) > len(samples) / 2


def test_identify_keeps_the_rows_and_replaces_its_own_columns(docs):
    found = identify(docs, learn_model(sample_texts(docs)))
    assert found.columns == [c for c in docs.columns if c != "score"] + ["lang_pred", "score"]
    assert found.count() == docs.count()


def test_mix_meets_its_targets(spark):
    rows = [(k, sentence(k, SPOKEN["en"], 20 + k % 30), "abc"[min(2, k % 7 // 3)]) for k in range(900)] + [(1000, None, None), (1001, "word", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(map(tuple, mixed_documents(t).collect())) for t in (table, table.repartition(7)))
    assert first == again
    sources = {k: s for k, _, s in rows}
    taken, sizes, targets = Counter(), Counter(), {}
    for key, size, source_size, target, copies in first:
        assert 0 <= copies <= 2
        taken[sources[key]] += copies * size
        sizes[sources[key]] += size
        targets[sources[key]] = target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6
        assert taken[source] == pytest.approx(target, rel=0.02, abs=50)


# Made-up personal data for the test.
PERSONAL = "Mail ann.b@mail.example.org or 10.0.0.255, not 10.0.0.256. Card 4111 1111 1111 1111, not 4111 1111 1111 1112. Call +49 (30) 1234-567."


def test_personal_data_is_confirmed_by_checks():
    assert [(s.kind, PERSONAL[s.start : s.end]) for s in find(PERSONAL) if s.score == 1] == [
        ("email", "ann.b@mail.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 1234-567"),
    ]
    assert [s.kind for s in find("Bank account: DE89 3704 0044 0532 0130 00")] == ["iban"]
    assert not find("Bank account: DE88 3704 0044 0532 0130 00")


def test_nearby_words_decide_on_weak_spans():
    assert [s.kind for s in find("social security 123-45-6789")] == ["national_id"]
    assert not find("order 123-45-6789")


def test_account_numbers_end_where_their_country_says():
    """Made-up account numbers followed by words in capitals."""
    text = "Pay BE68 5390 0754 7034 NOW or DE89370400440532013000 TODAY"
    assert [text[s.start : s.end] for s in find(text)] == ["BE68 5390 0754 7034", "DE89370400440532013000"]


def test_context_can_reject_an_account_number_and_counts_whole_words():
    assert not find("serial BE68 5390 0754 7034")
    assert [s.kind for s in find("serial of the bank account BE68 5390 0754 7034")] == ["iban"]
    assert not find("syntax 123-45-6789")


def plain_base(text):
    """The four checked kinds by their patterns alone."""
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0:
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_base_spans_equal_the_plain_patterns():
    draw = random.Random(4)
    pieces = [*"0123456789", " ", "-", ".", "@", "+", "a", "b.c", "(", "@x.de", "1.2.3.4", "4111111111111111", "\n", "é", "%"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randrange(40)))
        assert [(s.kind, s.start, s.end) for s in find(text) if s.kind in ("email", "ip", "card", "phone")] == plain_base(text), text


def test_toxic_texts_are_found_in_any_language(spark):
    """Made-up insults: listed ones in English, unlisted ones that only the labels give away in the other language."""
    rows = []
    for k in range(400):
        words = sentence(k, SPOKEN["en" if k % 2 else "de"], 50).split()
        toxic = k % 5 == 0
        if toxic:
            for place in (5, 20, 35):
                words.insert(place + k % 4, random.Random(k + place).choice(["idiot", "worthless", "scum"] if k % 2 else ["zwackelig", "zwackelen"]))
        rows.append((k, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity(table.drop("toxic"), table.filter("doc_id < 200")).collect()}
    assert [k for k, _, toxic in rows if (scores[k] >= 0.5) != bool(toxic)] == []
    assert scores[900] == scores[901] < 0.5


def test_capitals_with_accents_are_read_like_small_letters():
    """Made-up insults."""
    lexicon = Lexicon(_listed(), {}, {})
    votes = [read_texts(pa.array([text]), lexicon)[0][0] for text in ("Quel CRÉTIN", "quel crétin", "So ein MÜLL × É", "so ein müll", "ein Haus")]
    assert votes[0] == votes[1] > 0
    assert votes[2] == votes[3] > 0
    assert votes[4] == 0


def test_word_lists_work_without_labels(docs):
    found = toxicity(docs, docs.select("text", docs["size"].alias("toxic")).filter("false"))
    assert found.count() == docs.count()
    assert found.filter("score >= 0.5").count() == 0


def test_empty_tables_stay_empty(empty):
    assert quality_rules(empty).count() == 0
    assert identify(empty, learn_model(sample_texts(empty))).count() == 0
    assert mixed_documents(empty).count() == 0
    assert personal_data(empty).count() == 0
    assert toxicity(empty, empty.select("text", empty["size"].alias("toxic"))).count() == 0
