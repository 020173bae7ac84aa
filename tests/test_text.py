import random

import pytest
import regex

from feedbackmart.queries.text import derived_lexicon, review_preprocess, tfidf_weights
from feedbackmart.schema import LEXICON, REVIEW_DIM
from feedbackmart.sentiment.english import derive_lexicon
from feedbackmart.sentiment.lexicon import MAX_INLINE_ENTRIES, Lexicon, preprocess
from feedbackmart.sentiment.tfidf import build_vocabulary
from tests.support import executed_plan, frame, logged_events, read_rows, values

STOP_WORDS = {"a", "was"}
LEMMAS = {"was": "wa", "ts": "t", "t": "a", "é": "ee"}


def make_reviews_df(spark, *texts):
    rows = [{"review_id": n, "review_text": text} for n, text in enumerate(texts)]
    return frame(spark, REVIEW_DIM, rows)


def make_lexicon_df(spark):
    words = sorted({*STOP_WORDS, *LEMMAS})
    entries = [
        {"word": w, "is_stop": w in STOP_WORDS, "lemma": LEMMAS.get(w)} for w in words
    ]
    return frame(spark, LEXICON, entries)


def step_by_step(text):
    matches = regex.findall(
        r"[\p{L}\p{N}]+(?:[-.'][\p{L}\p{N}]+)*", (text or "").lower()
    )
    words = [regex.sub(r"(n't|'m|'s|'re|'ve|'ll|'d)\Z", "", match) for match in matches]
    tokens = [w for w in words if w and not set(w) & set("-.'") and w not in STOP_WORDS]
    return [LEMMAS.get(token, token) for token in tokens]


@pytest.mark.parametrize("max_inline_entries", [MAX_INLINE_ENTRIES, 1])
def test_tokens_match_reference_implementation_with_inline_and_joined_lexicon(
    spark, no_broadcast, max_inline_entries
):
    # Random text with many apostrophes, word separators and characters with unusual case mappings.
    rng = random.Random(0)
    pieces = [*"ants'''-. 1_ÉİΣ𝒜²\u0301\n", "n't", "'s", "'ll", "WAS", " "]
    texts = [
        None,
        *("".join(rng.choices(pieces, k=rng.randrange(14))) for _ in range(5000)),
    ]
    lexicon = Lexicon(make_lexicon_df(spark), max_inline_entries)
    expected = [
        (n, " ".join(t), len(t)) for n, t in enumerate(map(step_by_step, texts))
    ]
    assert values(preprocess(make_reviews_df(spark, *texts), lexicon)) == expected


def test_long_text_is_not_truncated(spark):
    text = "a-" * 100_000 + "a " + "b" * 100_000 + "-c " + "word " * 100_000 + "finish"
    row = preprocess(
        make_reviews_df(spark, text), Lexicon(make_lexicon_df(spark))
    ).first()
    assert row.token_count == 100_001 and row.processed_text.endswith("word finish")


def test_vocabulary_cutoff_breaks_ties_by_code_point(spark):
    reviews = make_reviews_df(spark, "zz zz 𝒜𝒜 ｚｚ", "bb")
    documents = Lexicon(frame(spark, LEXICON, [])).with_terms(reviews, "review_id")
    assert values(
        build_vocabulary(documents, size=3), "term", "term_count", "doc_count"
    ) == [
        ("bb", 1, 1),
        ("zz", 2, 1),
        ("ｚｚ", 1, 1),
    ]


@pytest.mark.parametrize("query", [review_preprocess, tfidf_weights])
def test_texts_are_tokenised_once_in_the_jvm_without_a_shuffle(
    spark, sample_dir, query
):
    with logged_events(spark) as events:
        last_plan = executed_plan(query(spark, sample_dir))
    plans = [
        e["physicalPlanDescription"]
        for e in events
        if e["Event"].endswith("ExecutionStart")
    ]
    (tokeniser_plan,) = [plan for plan in plans if "regexp_extract_all" in plan]
    assert tokeniser_plan.count("regexp_extract_all") == 1
    assert "Exchange" not in tokeniser_plan + last_plan and "Python" not in "".join(
        plans
    )


def test_derived_lexicon_tokenises_reviews_once(spark, sample_dir):
    assert (
        executed_plan(derived_lexicon(spark, sample_dir)).count("regexp_extract_all")
        == 1
    )


def test_plural_is_lemmatised_only_if_singular_appears_in_reviews(spark):
    plurals = "boxes box batteries battery shelves shelf bases base base bas"
    entries = derive_lexicon(
        make_reviews_df(spark, plurals, "glass glas scissors this thi")
    )
    assert dict(values(entries.filter("NOT is_stop"), "word", "lemma")) == {
        "bases": "base",
        "batteries": "battery",
        "boxes": "box",
        "shelves": "shelf",
    }


def test_custom_lemmatiser_is_called_once_per_distinct_word(spark):
    calls = spark.sparkContext.accumulator(0)

    def lemmatize(word):
        calls.add(1)
        return {"mice": "mouse"}.get(word, word)

    reviews = make_reviews_df(spark, "mice and mice", "Mice or cats")
    entries = derive_lexicon(
        reviews, stop_words=["and", "or", "and"], lemmatize=lemmatize
    )
    assert values(entries) == [
        ("and", True, None),
        ("mice", False, "mouse"),
        ("or", True, None),
    ]
    assert calls.value == 2


def test_derived_lexicon_closely_matches_curated_lexicon(spark, sample_dir):
    curated = {row["word"]: row for row in read_rows(sample_dir, LEXICON)}
    derived = derived_lexicon(spark, sample_dir).collect()
    assert len({row.word for row in derived}) == len(derived)
    common_entries = [row for row in derived if row.lemma and row.word in curated]
    lemma_matches = [row.lemma == curated[row.word]["lemma"] for row in common_entries]
    assert len(lemma_matches) > 50 and sum(lemma_matches) / len(lemma_matches) > 0.95
    stop_words = {word for word, row in curated.items() if row["is_stop"]}
    assert len(stop_words & {row.word for row in derived if row.is_stop}) > 0.8 * len(
        stop_words
    )
