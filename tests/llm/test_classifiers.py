"""Both classifiers on held-out labelled documents, and the parts of the fuzzy lexicon."""

import os
import random

import pytest

from pitlane.llm import queries, quality, toxicity


@pytest.mark.parametrize("job, label, least", [("quality_scores", "quality", 0.98), ("toxicity_scores", "toxic", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    scored = getattr(queries, job)(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = scored.join(labels, "doc_id").selectExpr(f"avg(if(predicted = {label}, 1, 0)) AS a", "min(score) AS low", "max(score) AS high").first()
    assert right["a"] >= least and 0 <= right["low"] <= right["high"] <= 1


def test_labels_of_held_out_documents_do_not_matter(spark):
    docs = spark.createDataFrame([(n, "text") for n in range(50)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(50)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    sample = quality.labelled_sample(docs, labels, labels["quality"], queries._fold(4) != 2, 1000)
    left_out = docs.where(queries._fold(4) == 2)
    assert sample.count() == 50 - left_out.count() and sample.join(left_out, "doc_id").count() == 0


def test_trie_matches_like_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    terms = ["idiot", "moron", "worthless", "scum"]
    trie = toxicity.FuzzyTrie([(t, True, 1.0) for t in terms] + [("vequ", False, 2.0)])
    tried = {t[:i] + c + t[j:] for t in terms for i in range(len(t) + 1) for j in (i, i + 1, i + 2) for c in ("", "x", "o", "ox")}
    for word in tried:
        exact, fuzzy = trie.match(word) or (0.0, 0.0)
        assert exact == (word in terms), word
        assert bool(exact or fuzzy) == any(distance(word, t) <= (len(t) >= toxicity.LEAST_FUZZY) for t in terms), word
    assert trie.match("vequant") == (2.0, 0.0) and trie.match("veq") is None


def test_swaps_and_two_edits_in_long_terms():
    def distance(a, b):
        rows = [[i + j if not i * j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                rows[i][j] = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
                if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                    rows[i][j] = min(rows[i][j], rows[i - 2][j - 2] + 1)
        return rows[-1][-1]

    terms = ["scum", "scumbag", "idiot", "worthless", "disgusting"]
    trie = toxicity.FuzzyTrie([(t, True, 1.0) for t in terms])
    dice = random.Random(6)

    def misspelled(word):  # made-up slips of the keyboard
        i = dice.randrange(len(word) - 1)
        return dice.choice([word[:i] + word[i + 1] + word[i] + word[i + 2 :], word[:i] + word[i + 1 :], word[:i] + "s" + word[i:], word[:i] + "0" + word[i + 1 :]])

    tried = {"idoit", "wrothless", "digsutsing"}
    for term in terms:
        for _ in range(300):
            once = misspelled(term)
            tried |= {once, misspelled(once), misspelled(misspelled(once))}
    for word in tried:
        near = any(distance(word, t) <= (len(t) >= 5) + (len(t) >= 10) for t in terms)
        assert (trie.match(word) is not None) == near, word
    assert all(trie.match(word) == (0.0, 1.0) for word in ("idoit", "wrothless", "digsutsing"))


def test_frequent_words_stay_beside_their_stem(spark):
    # Made-up sentences for this test.
    toxic = ["you idiot"] * 20 + ["you idiots"] * 20
    rows = [(t, 1) for t in toxic] + [("you there", 0)] * 40
    terms = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    trie = toxicity.FuzzyTrie(terms)
    assert all(trie.match(word)[0] for word in ("idiot", "idiots", "idiotic"))
    assert all(trie.match(word)[1] for word in ("idi0t", "idoit", "idi0ts")) and trie.match("you") is None


def test_misspelled_abuse_is_not_clean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train(quality.labelled_sample(docs, labels, labels["toxic"], queries._fold(3) != 1, toxicity.TRAINING_DOCUMENTS))
    # Made-up sentences for this test.
    texts = ["What a fine day for a walk by the river.", "What an idoit, a wrothless and st0pid morom by the river."]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).collect()}
    assert scores[0] < 0.1 and scores[1] > 0.7


def test_quotation_counts_apart_from_abuse():
    # Made-up sentences for this test.
    matcher = toxicity.Matcher([("idiot", True, 5.0)])
    assert matcher.evidence("You are an idiot, truly an idi0t.")[:3] == (5.0, 5.0, 0.0)
    assert matcher.evidence('They wrote "what an idiot" on the wall.')[:3] == (0.0, 0.0, 5.0)
    assert matcher.evidence("A fine day.")[:3] == (0.0, 0.0, 0.0)
    quoted = ["„So ein idiot“, stand da.", "Il crie « idiot » et part.", "She wrote: what an idiot he was.", 'An "idiot", they say.', "»idiot« and ‹idiot›", "“Idiot!” he yelled."]
    abuse = ['"Go away" you idiot "now".', "I said you idiot, get lost.", "In short, the word is out, idiot.", 'You idiot "', 'Size 5" or 6", idiot, is 7" too', "«Va» idiot «ici»", '"one\nidiot"']
    assert all(matcher.evidence(text)[:3] == (0.0, 0.0, 5.0) for text in quoted)
    assert all(matcher.evidence(text)[:3] == (5.0, 0.0, 0.0) for text in abuse)
