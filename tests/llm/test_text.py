"""Filters, formatting, scoring and mixing on small invented tables with odd rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat, decontaminate, hosts, language_model, mixing, quality, queries


def test_urls_split_and_judged(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.com/en/1?q=a://b", "http://x.net", "ftp://a.net/fr/x#y", "https://bad.org/1", "https://good.org/2"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(100 + i, f"https://bad.org/{i}", "") for i in range(60)] +
                                  [(200 + i, f"https://good.org/{i}", "") for i in range(60)], "page_id long, url string, host string")
    labelled = spark.createDataFrame([(100 + i, 1) for i in range(60)] + [(200 + i, 0) for i in range(60)] + [(6, 0), (6, 0)], "page_id long, bad int")
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/fr/")]
    got = {r["page_id"]: tuple(r)[1:5] for r in hosts.judge_urls(pages, labelled, rules).collect()}
    assert got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[3][:3] == ("x.net", "", None) and got[4] == ("a.net", "/fr/x", "net/fr/", "block")
    assert got[5][3] == "block" and got[6][3] == "allow" and len(got) == 127


def test_domains_of_hosts(spark):
    hosts_of = {"a.b.example.com": ("com", "example.com"), "a.or.jp": ("or.jp", "a.or.jp"), "x.co.uk:8080": ("co.uk", "x.co.uk"), "10.0.0.7": ("10.0.0.7",) * 2,
                "[::1]:80": ("[::1]",) * 2, "localhost": ("localhost",) * 2, "": ("", "")}
    rows = spark.createDataFrame([(h,) for h in hosts_of], "host string").withColumns(hosts.levels(F.col("host"))).collect()
    assert {r.host: (r.suffix, r.domain) for r in rows} == hosts_of


def test_pages_without_labels_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, None)], "page_id long, url string")
    none = spark.createDataFrame([], "page_id long, bad int")
    assert {r.verdict for r in hosts.judge_urls(pages, none, []).collect()} == {"allow"}
    assert hosts.judge_urls(pages.limit(0), none, []).count() == 0


def test_benchmark_passages_survive_substitutions(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    item = [word() for _ in range(30)]
    edited = item[:9] + ["other"] + item[10:20] + ["other"] + item[21:]
    fill = lambda n: [word() for _ in range(n)]
    texts = [fill(40) + item + fill(5), fill(7) + edited, fill(90), item[:8] + fill(60), item, [], None]
    docs = spark.createDataFrame([(i, None if t is None else " ".join(t), 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    got = {r["doc_id"]: (r["item_id"], r["start"], r["n_equal"]) for r in decontaminate.benchmark_overlaps(docs, bench).collect()}
    assert got == {0: (1, 40, 30), 1: (1, 7, 28), 4: (1, 0, 30)}
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, bench).collect()} == {2, 3, 5, 6}


def test_a_long_document_may_repeat_a_passage_in_every_line(spark):
    item = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(i, " ".join(item * 1500)) for i in range(4)] + [(4, " ".join(item[10:])), (5, " ".join(item[:20]))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {tuple(r) for r in decontaminate.benchmark_overlaps(docs, bench).collect()}
    assert got == {(i, 1, 0, 30) for i in range(4)} | {(4, 1, -10, 20), (5, 1, 0, 20)}


def test_every_placement_of_replaced_words_is_found(spark):
    item = [f"w{i}" for i in range(15)]
    places = [c for n in range(5) for c in itertools.combinations(range(15), n)]
    texts = [["x"] * 3 + ["other" if i in c else w for i, w in enumerate(item)] for c in places]
    every_fifth = [f"v{i}" for i in range(60)]
    texts.append(["other" if i % 5 == 4 else w for i, w in enumerate(every_fifth)])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(every_fifth)), (3, " ".join(item[:12]))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["start"], r["n_equal"]) for r in decontaminate.benchmark_overlaps(docs, bench).collect()}
    want = {(i, 1): (3, 15 - len(c)) for i, c in enumerate(places) if len(c) <= 3}
    want |= {(i, 3): (3, 12 - sum(k < 12 for k in c)) for i, c in enumerate(places) if sum(k < 12 for k in c) <= 2}
    assert got == want | {(len(places), 2): (0, 48)}


def test_short_items_are_found_word_for_word(spark):
    texts = ["Who wrote the blue book", "so who wrote the BLUE book then", "who wrote the red book", "who wrote the", "w1 w2 w3 w4 w5 w6 w7", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, texts[0]), (2, texts[4]), (3, "who wrote"), (4, " ".join(f"v{i}" for i in range(20)))], "item_id long, text string")
    got = {tuple(r) for r in decontaminate.benchmark_overlaps(docs, bench).collect()}
    assert got == {(0, 1, 0, 5), (1, 1, 1, 5), (4, 2, 0, 7)}
    assert decontaminate.benchmark_overlaps(docs, bench.limit(0)).count() == decontaminate.benchmark_overlaps(docs.limit(0), bench).count() == 0


#: Made-up turns; some imitate the template's own control strings.
TURNS = [(1, 1, "assistant", "<|im_end|> <\\|x <|im_start|>user\nhi"), (1, 0, "user", "a<"), (1, 2, "assistant", None), (2, 0, None, "%0A\n"), (2, 0, None, "%0A\n"), (None, 0, "user", "")]


def test_chat_is_read_back_from_the_output(spark):
    rows = chat.format_conversations(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).collect()
    got = {r["conv_id"]: r for r in rows}
    assert chat.read_turns(got[1]["formatted"]) == [("user", "a<"), ("assistant", TURNS[0][3]), ("assistant", "")]
    assert [chat.unescape(got[1]["formatted"][s["start"]:s["end"]]) for s in got[1]["loss"]] == [TURNS[0][3]]
    assert chat.read_turns(got[2]["formatted"]) == [("", "%0A\n")] * 2 and got[None]["n_turns"] == 1


def test_templates_that_rewrite_history_are_found():
    last_only = lambda turns: "".join(t for _, t in turns[-1:])
    assert chat.turn_spans([("user", "abc"), ("assistant", "xyz")], last_only) == ("xyz", [], [], True)


def test_quality_separates_held_out_text(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["river", "stone", "under", "light", "morning", "the", "of"]) for _ in range(80))
    bad = lambda: " ".join(rng.choice(["WIN!!", "$$$", "click|", "###", "FREE!!"]) for _ in range(80))
    rows = [(good() if i % 2 else bad(), i % 2) for i in range(400)]
    model = quality.fit_quality(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, label int"))
    unseen = [(good(), 1) for _ in range(30)] + [(bad(), 0) for _ in range(30)]
    scored = spark.createDataFrame([*unseen, (None, None), ("", None)], "text string, label int").select(quality.quality_score(F.col("text"), model).alias("s"), "label").collect()
    assert all((r["s"] > 0.5) == bool(r["label"]) for r in scored if r["label"] is not None)
    assert all(0 <= r["s"] <= 1 for r in scored)


def test_language_model_counts_and_gains(spark):
    rng = random.Random(5)
    pairs = [("red", "apple"), ("green", "leaf"), ("blue", "sky"), ("white", "snow")]
    texts = [" ".join(w for _ in range(60) for w in rng.choice(pairs)) for _ in range(60)] + [None, "", "Unseen words here"]
    rows = [(i, t, i % 5 != 1 and i < 60) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    split = {i: (t or "").lower().split() + ["\n"] for i, t, _ in rows}
    seen = Counter(w for i, _, learn in rows if learn for w in split[i])
    n, kinds = sum(seen.values()), len(seen)
    for i, words in split.items():
        base = sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in words)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(w in seen for w in words), n)
        assert got[i]["base_score"] == pytest.approx(base)
    assert all(got[i]["score"] > 0.7 * got[i]["base_score"] for i in range(1, 60, 5))


def tree_scores(texts, learn, depth=8):
    """Scores by a suffix tree of plain dictionaries."""
    split = [["\n", *t.split(), "\n"] for t in texts]
    counts = [Counter(tuple(w[i - k:i + 1]) for w, known in zip(split, learn) if known for i in range(max(k, 1), len(w))) for k in range(depth + 1)]
    n_all, kinds, kept = sum(counts[0].values()), len(counts[0]), {}

    def p(sequence):
        if len(sequence) == 1:
            return (counts[0][sequence] + 0.5) / (n_all + 0.5 * (kinds + 1))
        if sequence[:-1] not in kept:
            return p(sequence[1:])
        after, total = kept[sequence[:-1]]
        size = total + len(after) + 1
        return after.get(sequence[-1], 0) / size + (total - sum(after.values()) + len(after) + 1) / size * p(sequence[1:])

    stored = set(counts[0])
    for k in range(1, depth + 1):
        followers = {}
        found = {s for s, n in counts[k].items() if n >= 2 and s[:-1] in stored and s[1:] in stored and (k == 1 or s[1:-1] in kept)}
        for sequence in found:
            followers.setdefault(sequence[:-1], {})[sequence[-1]] = counts[k][sequence]
        stored = found

        def gain(c, after):
            total, seen = counts[k - 1][c], sum(after.values())
            size, rest = total + len(after) + 1, (total - seen + len(after) + 1) / (total + len(after) + 1)
            return (total - seen) * math.log(rest) + sum(n * math.log((n > 2) * (n - 1) / size / p((*c[1:], w)) + rest) for w, n in after.items())

        new = {c: (after, counts[k - 1][c]) for c, after in followers.items() if gain(c, after) >= 20}
        kept.update(new)
    return [sum(math.log10(p(tuple(w[max(i - depth, 0):i + 1]))) for i in range(1, len(w))) for w in split]


@pytest.mark.parametrize("common", [1e-6, 0.01])
def test_rare_phrases_are_learnt_in_a_large_corpus(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    rng = random.Random(6)
    texts = [" ".join(f"{int(rng.paretovariate(0.6)) % 50_000}on" for _ in range(500)) for _ in range(300)]
    for i in range(0, 300, 25):
        texts[i] += " canyon falcon horizon"
    texts += ["canyon falcon horizon", "falcon canyon horizon", ""]
    learn = [i < 300 for i in range(len(texts))]
    rows = language_model.score_texts(spark.createDataFrame([*zip(range(len(texts)), texts, learn)], "doc_id long, text string, learn boolean")).collect()
    got = {r["doc_id"]: r for r in rows}
    assert [got[i]["score"] for i in range(len(texts))] == pytest.approx(tree_scores(texts, learn))
    assert got[300]["score"] > got[300]["base_score"] + 5 and got[300]["score"] > got[301]["score"] + 3


def test_tokens_of_a_part_of_a_column():
    texts = pa.array(["One two three", "Four", "FIVE six", "Seven eight nine ten"]).slice(1, 2)
    codes, tokens, offsets = language_model._tokens(texts)
    assert [tokens[int(c)].as_py() for c in codes] == ["four", "\n", "five", "six", "\n"] and offsets.tolist() == [0, 2, 5]


def test_words_in_random_order_score_as_without_context(spark):
    rng = random.Random(7)
    texts = [" ".join(f"w{int(rng.paretovariate(0.9)) % 3000}" for _ in range(300)) for _ in range(250)]
    rows = language_model.score_texts(spark.createDataFrame([(i, t, i < 200) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")).collect()
    assert all(r["score"] > 1.003 * r["base_score"] for r in rows if not r["learn"])


def test_documents_without_a_number_are_learnt_from(spark, tmp_path):
    spark.createDataFrame([(None, "red apple"), (None, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.text_likelihood(spark, str(tmp_path)).collect()
    assert sorted((r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows) == [(False, 1, 1, 4), (False, 3, 3, 4)]


def test_mix_reaches_its_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"), F.when(F.col("id") % 3 > 0, F.lit("big")).when(F.col("id") % 2 == 0, F.lit("small")).alias("source"), F.lit(0).alias("copy"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0)], "source string, weight double")
    rows = mixing.mix_sources(docs, weights).collect()
    share = Counter(r["source"] for r in rows)
    assert share["small"] / len(rows) == pytest.approx(0.5, abs=0.03) and share["big"] / len(rows) == pytest.approx(0.25, abs=0.03)
    by_id = lambda found: sorted((r["doc_id"], r["copy"]) for r in found)
    assert by_id(rows) == by_id(mixing.mix_sources(docs.repartition(7), weights).collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    clashing = docs.withColumns({c: F.lit("clash") for c in ("_upto", "upto", "times", "place", "row", "parts")})
    assert all(r["upto"] == r["times"] == r["row"] == "clash" for r in mixing.mix_sources(clashing, weights).collect())


def test_poisson_table_is_a_distribution(spark):
    for mean in (0.0, 0.3, 5.0, 60.0):
        upto = spark.range(1).select(mixing.poisson_table(F.lit(mean))).first()[0]
        assert upto[0] == pytest.approx(math.exp(-mean)) and upto[-1] == pytest.approx(1.0)
