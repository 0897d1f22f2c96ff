"""Corpus operators on small made-up rows, odd ones included, against brute force or exact round trips."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from stayframe.llm import backoff_model, chat_format, decontamination, language_id, personal_data, quality_ledger, sentencepiece_codec, similar_documents, token_counts, toxicity
from stayframe.llm.components import connected_components

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (4, "One"), (None, "one two three four five six"), (5, "word " * 5000)]


def sentences(seed, n, words):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(rng.randint(3, 60))) for _ in range(n)]


def test_similar_documents_equal_brute_force(docs):
    rng = random.Random(1)
    texts = sentences(1, 60, "a b c d e f g h".split())
    for text in texts[:30]:
        for _ in range(3):
            words = text.split()
            words[rng.randrange(len(words))] = rng.choice("xyz")
            texts.append(" ".join(words))
    rows = list(enumerate(texts, 10)) + ODD
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    for percent in (60, 85):
        label = {i: key for i, (key, _) in enumerate(rows)}
        links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and a & b and 100 * len(a & b) >= percent * len(a | b)]
        changed = True
        while changed:
            changed = False
            for i, j in links:
                least = min((x for x in (label[i], label[j]) if x is not None), default=None)
                changed |= (label[i], label[j]) != (least, least)
                label[i] = label[j] = least
        got = similar_documents.similar_documents(docs(rows), n=3, percent=percent).collect()
        assert Counter(map(tuple, got)) == Counter((key, len(sets[i]), label[i]) for i, (key, _) in enumerate(rows))


def test_empty_tables(spark, docs):
    none = docs([(1, "x")]).where("false")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert similar_documents.similar_documents(none).count() == 0
    assert decontamination.contamination(none, benchmark).count() == 0
    assert decontamination.contamination(docs(ODD), benchmark.where("false")).where("size(hit_words) > 0").count() == 0
    assert quality_ledger.ledger(none).count() == 0
    assert personal_data.with_personal_spans(none).count() == 0
    assert backoff_model.log_probabilities(docs(ODD), backoff_model.learn(none)).count() == len(ODD)
    labelled = none.selectExpr("doc_id", "text", "'en' AS lang")
    assert {r["lang_pred"] for r in language_id.identify(docs(ODD), language_id.learn_centroids(labelled)).collect()} == {"und"}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect())
    assert got == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 160)}


def test_sentencepiece_equals_the_library(docs, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(2)
    texts = [t for _, t in ODD] + ["".join(rng.choice("abé ß\n▁😀.-\x00thein") for _ in range(rng.randint(0, 80))) for _ in range(300)] + ["a" * 3000]
    coded = sentencepiece_codec.encoded(docs(list(enumerate(texts))), model_file)
    decoded = {r["doc_id"]: r for r in sentencepiece_codec.decoded(coded, model_file).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert list(decoded[i]["ids"]) == ids and decoded[i]["text"] == library.decode(ids)


def test_contamination_spans_and_blocks(spark, docs):
    benchmark = spark.createDataFrame([(1, "One two three, four five!"), (2, "tiny item"), (3, None), (None, "no id here at all")], "item_id int, text string")
    text = "Été: ONE  two-three four; then a tiny\nitem"
    rows = docs([(7, text), (8, "one two four three"), (7, text), *ODD])
    for per_scan in (100, 1):
        found = decontamination.contamination(rows, benchmark, n=3, windows_per_scan=per_scan).where("doc_id = 7").collect()
        assert len(found) == 2
        for row in found:
            assert sorted(row["items"]) == ["1", "2"] and sorted(row["hit_words"]) == [1, 2, 3, 4, 7, 8]
            assert {text[s["start"] : s["end"]] for s in row["spans"]} == {"ONE  two-three four", "tiny\nitem"}


def test_personal_data_plain_and_disguised(docs):
    # Made-up addresses and numbers.
    cases = {
        "mail a.b@c-d.example, 10.0.0.256 and 10.0.0.25": ["a.b@c-d.example", "10.0.0.25"],
        "jane.doe [at] example [dot] com": ["jane.doe [at] example [dot] com"],
        "ask ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ": ["ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"],
        "call plus one five five five one two three four five six seven!": ["plus one five five five one two three four five six seven"],
        "4111 1111 1111 1111 or 4111 1111 1111 1112": ["4111 1111 1111 1111"],
        "look at the dot on it": [],
        "look at the dot in it, at home.In May": [],
        "to jane [AT] example [DOT] com": ["jane [AT] example [DOT] com"],
        "ask max at firma dot ch or eva At firma Dot pl": ["max at firma dot ch", "eva At firma Dot pl"],
        "write jane at example.com": ["jane at example.com"],
        "john dot smith at example dot com": ["john dot smith at example dot com"],
        "we met jane.doe at example.com": ["jane.doe at example.com"],
        "my e-mail address is jane at mail.example.com, thanks": ["jane at mail.example.com"],
    }
    rows = {r["doc_id"]: r for r in personal_data.with_personal_spans(docs(list(enumerate(cases)))).collect()}
    for i, (text, wanted) in enumerate(cases.items()):
        assert [text[s["start"] : s["end"]] for s in rows[i]["personal"]] == wanted
    assert personal_data.masked("to a@b.example now") == "to [EMAIL] now"


WEB_ADDRESSES = [
    "Visit us at example.com today", "Join us at www.example.org for more", "Look at example.com", "There is more at example.net.", "Write to us at example.com",
    "See the docs at docs.example.org/start", "He works at example.com now", "Everything is at https://example.com/a", "Our shop at example.com opens", "Contact us at example dot com",
    "It was sold at auction.In May it came back", "They met at noon. Com officers left", "Prices start at 5.99 in the shop", "the concert at arena.berlin", "We arrived at home.it was late",
]


def test_web_addresses_stay():
    assert [personal_data.masked(text) for text in WEB_ADDRESSES] == WEB_ADDRESSES


def test_restored_characters_know_their_source():
    rng = random.Random(11)
    for _ in range(200):
        text, plain = personal_data.Restored(""), "".join(rng.choice("abcdef") for _ in range(30))
        text.text, expected = plain, [(c, i, i + 1, False) for i, c in enumerate(plain)]
        for _ in range(3):
            edges = sorted(rng.sample(range(len(expected) + 1), 6)) if len(expected) > 6 else []
            parts = [(a, b, rng.choice(["", "x", "yz"])) for a, b in zip(edges[::2], edges[1::2])]
            text.replace(parts)
            for a, b, new in reversed(parts):
                expected[a:b] = [(c, expected[a][1], expected[b - 1][2], True) for c in new]
        got = list(zip(text.text, *(x.tolist() for x in text.origins))) if text.origins else expected
        assert got == expected


def test_quality_ledger_equals_plain_python(docs):
    texts = sentences(3, 40, "a b c".split()) + ["x y z\nx y z\n\nx y z", "## ** a", "one two three four five six seven eight " * 3]
    rows = list(enumerate(texts, 10)) + ODD[:4]
    got = {r["doc_id"]: r for r in quality_ledger.ledger(docs(rows)).collect()}
    for key, text in rows:
        words = (text or "").split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert [got[key][c] for c in ("n_words", "n_repeat_words", "n_dup_lines", "n_symbols")] == [len(words), len(covered), len(lines) - len(set(lines)), len(re.findall("[#*$%&|<>]", text or ""))]
    ablation = quality_ledger.ablation(quality_ledger.ledger(docs(rows)), "v2").collect()
    assert {r["rule"] for r in ablation} == set(quality_ledger.RULES) and all(r["n_only"] <= r["n_failed"] for r in ablation)


def test_chat_events_fold_and_read_back(spark):
    # A made-up log: a streamed answer that is generated anew, and a question that is edited.
    nasty = "\\<turn></turn>\n<text>\\l"
    log = [(1, 1, 1, "start", "user", "hi"), (1, 2, 2, "start", "assistant", "x"), (1, 2, 3, "regenerate", None, None), (1, 2, 5, "delta", None, "b"), (1, 2, 4, "delta", None, nasty), (1, 1, 6, "edit", None, "ho")]
    events = spark.createDataFrame(log, "conversation int, message int, sequence int, kind string, role string, text string")
    chat = chat_format.rendered(chat_format.final_messages(events)).select("*", chat_format.turns_of("formatted").alias("turns"), chat_format.trained_text("segments").alias("trained")).first()
    assert [tuple(t) for t in chat["turns"]] == [("user", "ho"), ("assistant", nasty + "b")] and chat["trained"] == nasty + "b"


def test_token_counts_across_blocks(spark, scratch):
    rng, rows, wanted = random.Random(4), [], {}
    for k in range(12):
        tokens = [rng.choice([0, 1, 2, 3] if k % 2 else [0] + [1] * 30) for _ in range(rng.randint(0, 50))]
        file = f"{scratch}/{k}.bin"
        np.array(tokens, "<u2").tofile(file)
        rows.append((f"file://{file}", 2 * len(tokens)))
        parts = "".join(map(str, tokens)).split("0")
        wanted |= {(f"file://{file}", i): len(p) for i, p in enumerate(parts if parts[-1] else parts[:-1])}
    got = token_counts.token_counts(spark.createDataFrame(rows, "file string, bytes long"), 0, block_tokens=7)
    assert {(r["file"], r["document"]): r["n_tokens"] for r in got.collect()} == wanted


def test_backoff_probabilities_sum_to_one(docs):
    texts = sentences(5, 200, "a b c d".split())
    model = backoff_model.learn(docs(list(enumerate(texts))), least_shares=(1e-9, 1e-3, 1e-3))
    scores = {r["doc_id"]: r for r in backoff_model.log_probabilities(docs([(0, "a"), (1, "a a"), (2, "a b"), (3, "a c"), (4, "a d"), (5, "a new"), (6, None)]), model).collect()}
    counts = Counter(w for t in texts for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    assert scores[0]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ("a", None)))
    assert scores[5]["n_known"] == 2 and scores[6]["n_tokens"] == 1
    total = 0.0
    for word in ("a", "b", "c", "d", None):
        (tokens, first), = backoff_model._tokens(pa.array([f"b a {word}" if word else "b a"]))
        total += 10 ** backoff_model._traverse(tokens, first, model.levels)[0][2]
    assert 0.99 < total < 1.0


def test_backoff_look_ups_in_many_ranges(docs, spark, monkeypatch):
    rows = [(i, " ".join(f"w{i * k % 40}" for k in range(30))) for i in range(300)]
    model = backoff_model.learn(docs(rows), least_shares=(1.0,) * 3)
    expected = {r["doc_id"]: r["score"] for r in backoff_model.log_probabilities(docs(rows), model).collect()}
    monkeypatch.setattr(backoff_model, "RANGE_TOKENS", 3000)
    assert {r["doc_id"]: r["score"] for r in backoff_model.log_probabilities(docs(rows), model).collect()} == pytest.approx(expected)
    # Each of the 4 ranges gives a row for each range of texts, not for each of the 300 texts.
    shared = (spark.sparkContext.broadcast(x) for x in (model.levels, model.known))
    assert backoff_model._weights_by_range(docs(rows).selectExpr("xxhash64(doc_id) AS place", "text"), model, *shared).count() == 16



def test_backoff_scores_equal_plain_python(docs):
    """All repeated n-grams count, whether they are held in memory or not."""
    texts = sentences(6, 150, [f"w{i}" for i in range(12)]) + ["seldom seen words"] * 2
    tokens = [[*t.split(), None] for t in texts]
    n_of = [Counter(tuple(t[i : i + k]) for t in tokens for i in range(len(t) - k + 1)) for k in (1, 2, 3)]
    total, words = sum(n_of[0].values()), len(n_of[0])

    def probability(context, word):
        if not context:
            return (n_of[0][word,] + 0.5) / (total + 0.5 * (words + 1))
        if n_of[len(context)][*context, word] >= 2:
            return (n_of[len(context)][*context, word] - 0.5) / n_of[len(context) - 1][context]
        after = [g[-1] for g, n in n_of[len(context)].items() if n >= 2 and g[:-1] == context]
        rest = (1 - sum(probability(context, w) for w in after)) / (1 - sum(probability(context[1:], w) for w in after)) if after else 1
        return rest * probability(context[1:], word)

    asked = dict(enumerate([*texts[:5], "seldom seen words", "w1 seldom seen w2 w2", "new seldom", ""]))
    again = [(5, asked[5]), (6, asked[6]), (6, asked[6])]
    for share in (1e-9, 0.05, 2.0):
        model = backoff_model.learn(docs(list(enumerate(texts))), least_shares=(share,) * 3)
        for row in backoff_model.log_probabilities(docs(list(asked.items()) + again), model).collect():
            text = [*asked[row["doc_id"]].split(), None]
            assert row["score"] == pytest.approx(sum(math.log10(probability(tuple(text[max(0, i - 2) : i]), w)) for i, w in enumerate(text)))


@pytest.mark.parametrize("disguised,plain", [("1d10t", "idiot"), ("i.d.i.o.t", "idiot"), ("l0$er", "loser"), ("stuuupid", "stupid")])
def test_restored_words(spark, docs, disguised, plain):
    trigrams = toxicity.learn_trigrams(docs([(i, "the loser is an idiot and stupid " * 3) for i in range(5)]))
    assert toxicity.restore(disguised, trigrams) == plain


def test_long_disguises_are_restored(docs):
    # A made-up insult, spaced out over a whole sentence, and a long word with separators.
    trigrams = toxicity.learn_trigrams(docs([(i, "you are a worthless idiot " * 3) for i in range(5)]))
    assert {"worthless", "idiot"} <= toxicity.restored_words("y o u  a r e  a  w o r t h l e s s  i d i o t", trigrams, {})
    assert any("idiot" in word for word in toxicity.restored_words("y o u a r e a w o r t h l e s s i d i o t", trigrams, {}))
    assert toxicity.restored_words("you.are.a.worthless.worthless.worthless.1d10t", trigrams, {}) == {"youareaworthlessworthlessworthlessidiot"}


def test_held_out_accuracy(spark, sf01):
    """Languages and toxicity of documents that the models haven't seen."""
    from stayframe.llm import queries

    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    found = [r for r in queries.document_languages(spark, sf01).collect() if r["held_out"] and truth[r["doc_id"]]]
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in found) > 0.95 * len(found)
    toxic = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    scored = [r for r in queries.document_toxicity(spark, sf01).collect() if r["held_out"] and r["doc_id"] in toxic]
    assert sum(toxic[r["doc_id"]] == r["predicted"] for r in scored) > 0.9 * len(scored)


def test_toxic_texts_are_found_in_each_language(spark, data_root):
    from stayframe.llm import queries

    folder = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"), "doc_id").where("lang IS NOT NULL AND toxic IS NOT NULL")
    found = queries.document_toxicity(spark, folder).where("held_out").join(truth, "doc_id").groupBy("lang", "toxic").agg({"predicted": "avg"}).collect()
    share = {(lang, toxic > 0): predicted for lang, toxic, predicted in found}
    for lang in ("de", "en", "es", "fr"):
        assert share[lang, True] > 0.6 and share[lang, False] < 0.15, share


def test_round_trip_equals_both_steps(docs, model_file):
    rows = docs([*ODD, (8, "naïve ▁ text\n" * 3)])
    both = sentencepiece_codec.round_trip(rows, model_file).select("doc_id", "ids", "decoded").collect()
    apart = sentencepiece_codec.decoded(sentencepiece_codec.encoded(rows, model_file), model_file).select("doc_id", "ids", "text").collect()
    assert sorted(map(repr, map(tuple, both))) == sorted(map(repr, map(tuple, apart)))


def test_toxicity_of_whole_rows(spark, docs):
    # Made-up insults that only labelled toxic texts have.
    texts = docs([(i, "you are an idiot" if i % 3 == 0 else "what a lovely day") for i in range(60)] + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    model = toxicity.learn(texts, labels)
    plain = toxicity.toxicity(texts, model).collect()
    whole = toxicity.toxicity(texts, model, keep_rows=True).collect()
    assert sorted(map(repr, ((r["doc_id"], r["score"]) for r in plain))) == sorted(map(repr, ((r["row"]["doc_id"], r["score"]) for r in whole)))
    assert all((r["score"] > 0.5) == ("idiot" in (r["row"]["text"] or "")) for r in whole)
    assert toxicity.toxicity(texts.where("false"), model).count() == 0


def test_signatures_travel_in_eight_bytes():
    signatures = np.random.default_rng(1).integers(0, 1 << 64, 5000, dtype=np.uint64)
    dealt = similar_documents._dealt(signatures, np.arange(5000, dtype=np.uint64), 7)
    assert dealt.num_rows == 7 and sum(len(x) for x in dealt.column("entries").to_pylist()) == 8 * 5000
    keys = np.concatenate([np.frombuffer(x, np.uint32)[::2] for x in dealt.column("entries").to_pylist()])
    assert sorted(keys) == list(range(5000))
