"""Training-text operators against brute-force versions on small made-up rows, odd ones included."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from callpulse.llm import decontamination, html_text, line_dedup, mixing, quality_classifier, quality_rules, repeated_text, sharding, simhash, url_filter

PROSE = "The grey heron waits beside the slow river until a careless fish drifts near, and then it strikes. "
LONG = " ".join(f"word{k * 7919 % 1000}" for k in range(900))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, empty, NULL, very long and repeated rows, and columns with clashing names."""
    texts = [PROSE * 3, PROSE * 3, PROSE * 3 + "Once.", "", None, " \n\t ", "Zwölf Boxkämpfer", LONG, LONG + " end", "BUY!! " * 40,
             "A | b | c\n" * 30, "x", PROSE + LONG[:900], "ab" * 400]
    rows = [(k, t, "en", ["s1", "s2", None][k % 3], 0, "other") for k, t in enumerate(texts)]
    rows += [rows[7], (None, PROSE * 2, None, None, None, None), (3, "same id, other text", "en", "s1", 1, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard string").repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1), (2, 1), (7, 1), (8, 1), (9, 0), (10, 0), (99, 0), (None, 1), (1, None)], "doc_id long, quality int")


def test_empty_tables(spark, docs, labels):
    none = docs.limit(0)
    assert simhash.keep_one_per_group(none).count() == 0
    assert quality_rules.keep_good_documents(none, labels).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert mixing.repeat_to_weights(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    assert quality_classifier.with_score(none, quality_classifier.train_classifier(none, labels)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_main_text(pages).count() == url_filter.judge_urls(pages).count() == 0


def test_quality_rules_counts_and_verdict(docs, labels):
    field = quality_rules.train_line_field(docs, labels)
    got = quality_rules.with_quality(docs, field, ["doc_id", "text"]).collect()
    assert len(got) == docs.count()
    for r in got:
        text, q = r["text"] or "", r["quality_rules"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == expected
        assert q["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (q["base_failed"] and q["kept"])


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(3)
    field = quality_rules.LineField(rng.normal(size=4), rng.normal(size=(2, 2)))
    features, text = rng.random((11, 4)), np.array([0] * 6 + [2] * 1 + [5] * 4)
    got = quality_rules.decode(field, features, text)
    for t in (0, 2, 5):
        rows = np.flatnonzero(text == t)

        def score(y):
            return sum(features[r] @ field.emission * v for r, v in zip(rows, y)) + sum(field.transition[a, b] for a, b in zip(y, y[1:]))

        options = [[n >> k & 1 for k in range(len(rows))] for n in range(1 << len(rows))]
        assert list(got[rows]) == max(options, key=score)


def test_classifier_separates_unseen_texts(spark):
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("ane", "ile", "ove", "urn")]
    rows = []
    for k in range(240):
        chosen = [str(w) for w in rng.choice(words, 40)]
        rows.append((k, " ".join(w.upper() + "!!" for w in chosen) if k % 3 == 0 else " ".join(chosen), int(k % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality_classifier.train_classifier(docs, docs.where("doc_id < 160"))
    got = {r["doc_id"]: r["score"] for r in quality_classifier.with_score(docs, weights).collect()}
    assert np.mean([(got[k] >= 0.5) == q for k, _, q in rows if k >= 160]) > 0.95


def test_repeated_passages_match_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    texts = [(r["text"] or "").encode() for r in rows]
    found = Counter(t[s:s + 200] for t in texts for s in range(len(t) - 199))
    expected = []
    for r, t in zip(rows, texts):
        covered = {k for s in range(len(t) - 199) if found[t[s:s + 200]] > 1 for k in range(s, s + 200)}
        spans = sum(k - 1 not in covered for k in covered)
        expected.append((str(r["doc_id"]), len(t), len(covered), spans, bytes(b for k, b in enumerate(t) if k not in covered)))
    got = [(str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_text.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("shift", [0, 40, 52])
def test_anchors_lie_at_the_first_smallest_key(shift):
    # Shifted keys differ in few low bits, which share their place with the position.
    keys = np.random.default_rng(4).integers(0, 1 << 63, 5000, dtype=np.uint64) >> np.uint64(shift)
    expected = [k + int(np.argmin(keys[k:k + 177])) for k in range(len(keys) - 176)]
    assert repeated_text.first_least(keys, 177).tolist() == expected


def test_repeated_windows_match_brute_force():
    rng = np.random.default_rng(6)
    texts, places, anchors = [], [], []
    for k in range(400):  # made-up runs of windows of 12 bytes, each of which holds an anchor of 3
        windows = int(rng.integers(1, 11))
        place = int(rng.integers(windows - 1, 10))
        text = rng.integers(0, 2, windows + 11).astype(np.uint8)
        text[place:place + 3] = 1, 0, k // 50
        texts.append(text.tobytes())
        places.append(place)
        anchors.append(k // 50)
    starts = [(a, p - s, t[s:s + 12]) for a, p, t in zip(anchors, places, texts) for s in range(len(t)) if len(t) - s >= 12]
    found = Counter(starts)
    expected = [len(t) - s >= 12 and found[a, p - s, t[s:s + 12]] > 1 for a, p, t in zip(anchors, places, texts) for s in range(len(t))]
    got = repeated_text.repeated_windows(repeated_text.Texts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])),
                                         np.array(anchors), np.array(places), 12)
    assert got.tolist() == expected and any(expected)


def test_runs_of_repeated_passages_take_one_pass_and_one_shuffle(spark):
    texts = spark.range(3).selectExpr("id AS text_key", "repeat('ab', 200) AS text")
    plan = repeated_text.find_runs(texts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and plan.count("Exchange") == 1


def test_suffix_merge_sort():
    data = np.random.default_rng(2).integers(97, 99, 3000).astype(np.uint8)
    suffixes = np.arange(2500)
    group = np.sort(np.random.default_rng(3).integers(0, 40, 2500))
    ordered = repeated_text.Suffixes(data, 12).sort(suffixes, group)
    raw = data.tobytes()
    for g in range(40):
        rows = np.flatnonzero(group == g)
        assert [raw[s:s + 12] for s in ordered[rows]] == sorted(raw[s:s + 12] for s in suffixes[rows])


def test_trie_join_finds_all_near_pairs():
    rng = np.random.default_rng(0)
    values = np.unique(np.concatenate([rng.integers(0, 1 << 63, 200, dtype=np.uint64), rng.integers(0, 64, 50, dtype=np.uint64)]))
    got = {(int(a), int(b)) for x, y in simhash.walk_trie(values, values, 2) for a, b in zip(x, y)}
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    assert got == {(a, b) for a, b in zip(*map(lambda v: v.tolist(), np.nonzero(near))) if a < b}


def test_simhash_components_and_one_per_group(docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for r in docs.join(simhash.with_fingerprint(docs).select("doc_id", "text_key", "fp").distinct(), "doc_id").selectExpr(
            "text", "fp", "text_key", "xxhash64(text) AS own").where("text_key = own").collect():
        assert r["fp"] % (1 << 64) == fingerprint(r["text"])
    groups = simhash.similar_groups(docs)
    assert groups.count() == docs.count()
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == groups.select("group").distinct().count()


@pytest.mark.parametrize("block_words", [10, 1000])
def test_benchmark_windows_match_brute_force(spark, docs, monkeypatch, block_words):
    monkeypatch.setattr(decontamination.item_blocks, "__defaults__", (block_words,))
    items = [(1, PROSE), (2, LONG[300:500]), (3, "Zwölf"), (4, None), (5, "!?"), (None, "same id"), (1, LONG[:100])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(len(own) - 12, min(len(own), 1))):
            windows.setdefault(tuple(own[k:k + 13]), set()).add("" if item is None else str(item))
    got = decontamination.with_matches(docs, benchmark, ["text"]).select("text", "benchmark_match.*", decontamination.hit_words().alias("n_hit"))
    for r in got.collect():
        own, hit, found = words(r["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(own[k:k + size])]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(own), len(hit), sorted(found))


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "w " * (20 + k % 50), ["a", "b", "c", None][k % 4 if k % 5 else 0]) for k in range(3000)] + [(0, "w " * 20, "a"), (None, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).toPandas()
    assert len(mixed) == len(rows) and (mixed.taken <= 3 * mixed["size"]).all()
    for _, own in mixed[mixed["size"] > 0].groupby("source", dropna=False):
        assert own["size"].sum() == own.source_size.iloc[0]
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 3 * mixing.BLOCK_WORDS
    assert mixing.target_sizes([10, 10, 80], [1, 2, 3]) == pytest.approx([17.5, 30, 52.5])
    repeated = mixing.repeat_to_weights(docs)
    total = repeated.selectExpr("source", "size(split(trim(text), ' ')) AS n").groupBy("source").sum("n").collect()
    targets = {r.source: r.target for r in mixed.itertuples()}
    for source, n in total:
        if source in ("a", "b", "c"):
            assert abs(n - targets[source]) < 600


def test_small_sources_get_their_share_of_the_mix(spark):
    small = {f"s{k:03}": n for k, n in enumerate([60] * 100 + [400] * 20 + [129, 257])}
    rows = [(k, "w " * 20, s) for s, n in small.items() for k in range(n // 20)] + [(k, "w " * (n % 20), s) for k, (s, n) in enumerate(small.items())]
    rows += [(k, "w " * 500, "large" + "abc"[k % 3]) for k in range(600)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert (mixed.taken <= 3 * mixed["size"]).all()
    for _, own in mixed.groupby("source"):
        assert own.taken.sum() == pytest.approx(own.target.iloc[0], rel=0.05)


def test_mix_with_a_last_source_without_words(spark):
    rows = [(k, "w " * 50, "ab"[k % 2]) for k in range(200)] + [(900, None, None), (901, "", None)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    for source in "ab":
        own = mixed[mixed.source == source]
        assert own.taken.sum() == pytest.approx(own.target.iloc[0], rel=0.05)
    assert mixed[mixed.source.isna()].taken.tolist() == [0, 0]


def test_shards_fit_and_split_only_where_needed(docs):
    limit = 1500
    got = sharding.assign_shards(docs, limit)
    assert got.columns == docs.columns and got.count() == docs.count()
    shards = {}
    for r in got.collect():
        shards.setdefault(r["shard"], []).append(len((r["text"] or "").encode()))
    assert all(sum(sizes) <= limit or len(set(sizes)) == 1 for sizes in shards.values())
    names = sorted(shards)
    assert all(not b.startswith(a) for a in names for b in names if a != b)
    assert {r["shard"] for r in sharding.assign_shards(docs).collect()} == {""}


def test_url_rules(spark):
    urls = {"http://a.net/x": ("net/", "block"), "HTTPS://A.Example.NET/en/1?q#f": ("example.net/en/", "allow"),
            "http://example.net.org/fr/": ("org/fr/", "allow"), "http://notexample.com/de/": (None, "allow"), "http://a.com/x.net/": (None, "allow"),
            "http://a.com/Login": (None, "block"), "no scheme": (None, "allow"), None: (None, "allow"), "http://a.net": (None, "allow"),
            "http://a.com/" + "y" * 3000 + ".JPG": (None, "block")}
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert [got[k] for k in range(len(urls))] == list(urls.values())


def test_main_text_drops_template_and_chrome(spark):
    page = ("<html><head><title>T{0}</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>On {0}</h1><p>Own &amp;\n "
            "text <b>{0}</b>.<p>More{0}<div class=thanks>Thanks for reading</div></article><div id=comments>Nice</div><footer>Imprint</footer>")
    rows = [(k, "http://one.example/" + str(k), page.format(k)) for k in range(12)] + [(90, None, None), (91, "x", ""), (92, "http://b.c/", "a < b")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in (3, 90, 91, 92)] == ["On 3 Own & text 3. More3", "", "", "a < b"]


@pytest.mark.parametrize("page, text", [
    ("<body class='no-sidebar'><p>Own", "Own"),
    ("<body class=sidebar><article class='post has-comments share'><p>Own</article>", "Own"),
    ("<div data-role=footer>Own</div><div role=menu>Home</div>", "Own"),
    ("<div class='main-nav'>Home</div><div>Own</div>", "Own"),
    ("<div><p class=ad>Buy<p>Own<p class=ad><b>Buy<div>text</div></div>", "Own text"),
    ("<p class=ad>Buy<hr>Own", "Own"),
    ("<ul><li class=share>Share<ul><li>it</ul><li>Own<li class='x ad'><p>Buy</ul>text", "Own text"),
    ("<dl><dt class=ad>Buy<dd>Own</dl><table><tr class=ad><td>Buy<tr><td class=ad>Buy<td>text</table>", "Own text"),
    ("<table class=ad><tr><td><p>Buy<table><tr><td>it</table>now</table>Own", "Own"),
    ("<html><head><title>T</title><body><p>Own text</p></body></html>", "Own text"),
    ("<head><meta charset=utf-8><link rel=x href=y>Own <b>text", "Own text"),
    ("<div class=advertisement-box>Buy</div><p>Own</p><div id=user-comments>Nice</div><div class='wp-block-newsletter x'>Mail</div>", "Own"),
])
def test_only_whole_names_and_open_elements_leave_text_out(page, text):
    assert html_text.main_text(page) == text


def test_copies_of_an_article_are_no_template(spark):
    page = "<html><body><p>Stand {2}</p><article><h1 id=post-{0}>On {0}</h1><p>Own text {0}.</p><div>Thanks for reading</div></article></body></html>"
    copies = [("copies.example", 1, 0)] * 8 + [("mixed.example", 1, k) for k in range(9)] + [("mixed.example", 2, 0)] * 10
    rows = [(k, f"http://{host}/{k}", page.format(n, host, stand)) for k, (host, n, stand) in enumerate(copies)]
    rows += [(100 + k, f"http://mixed.example/{k}", page.format(k, "", 0)) for k in range(3, 12)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[k] for k in range(8)} == {"On 1 Own text 1. Thanks for reading"}
    assert [{got[k] for k in part} for part in (range(8, 17), range(17, 27))] == [{"On 1 Own text 1."}, {"On 2 Own text 2."}]
    assert got[105] == "On 5 Own text 5."


def test_later_matching_lines_go(spark):
    words = [f"w{k}" for k in range(60)]
    near = words[:30] + ["changed"] + words[31:]
    far = words[:20] + ["a", "b"] + words[22:40] + ["c"] + words[41:]
    lines = [" ".join(words), "short line", "", " ".join(near), " ".join(far), "short  line", "other"]
    rows = [(1, "\n".join(lines)), (2, " ".join(near) + "\nnew"), (3, None), (4, ""), (2, " ".join(near) + "\nnew"), (None, "other\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def matches(a, b):
        a, b = ({tuple(x.split()[k:k + 5]) for k in range(max(len(x.split()) - 4, 1))} for x in (a, b))
        return 5 * len(a & b) >= 4 * len(a | b)

    ordered = [(d, x) for d, t in (rows[0], rows[1], rows[5]) for x in t.split("\n") if x.strip()]
    kept = {d: [x for k, (e, x) in enumerate(ordered) if e == d and not any(matches(x, y) for _, y in ordered[:k])] for d in (1, 2, None)}
    for r in line_dedup.drop_repeated_lines(docs).collect():
        if r["text"]:
            assert [x for x in r["text"].split("\n") if x.strip()] == kept[r["doc_id"]]
    assert line_dedup.with_removed_lines(docs).count() == len(rows)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("dense", [0, 1 << 22])
def test_later_matches_equal_a_comparison_of_all_pairs(monkeypatch, dense):
    monkeypatch.setattr(line_dedup, "_DENSE", dense)
    rng = np.random.default_rng(5)
    common = list(range(40))
    sets = [frozenset(common[:int(rng.integers(1, 41))] + rng.integers(100, 400, int(rng.integers(0, 9))).tolist()) for _ in range(150)]
    expected = [any(5 * len(a & b) >= 4 * len(a | b) for b in sets[:k]) for k, a in enumerate(sets)]
    assert line_dedup.later_matches([np.array([*x, *x], np.uint64) for x in sets]) == expected
    assert 0 < sum(expected) < len(sets)


@pytest.mark.parametrize("broadcast", [10 ** 6, 0])
def test_slots_of_the_element_that_holds_the_articles(spark, monkeypatch, broadcast):
    """Made-up pages without telling tags or names: only the template shows where the articles stand."""
    monkeypatch.setattr(html_text, "BROADCAST_TOKENS", broadcast)
    monkeypatch.setattr(html_text, "GROUP_PAGES", 5)
    page = ("<html><body><div class=k1><p>Offer {0} today</p></div><div class=k2><h2>On {0}</h2><p>{1}</p><p>Written by staff</p></div>"
            "<div class=k3><p>Reader {0} agrees</p></div></body></html>")
    rows = [(k, f"http://a.example/{k}", page.format(k, f"own{k} " * 20)) for k in range(12)] + [(50, "http://b.example/", page.format(1, "few"))]
    rows += [(60, "http://a.example/other", "<p>Another kind of page</p>"), (61, None, None)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "On 7 " + " ".join(["own7"] * 20)
    assert (got[60], got[61]) == ("Another kind of page", "")
    assert got[50] == "Offer 1 today On 1 few Written by staff Reader 1 agrees"


def test_template_classes_match_a_plain_grouping(spark):
    page = "<html><body><div><p>Hello</p></div><ul>{}</ul><p>{}</p><div class=z><p>Bye</p></div></body></html>"
    rows = [(k, "http://a.example/", page.format("<li>Item</li>" * (k % 3 + 1), f"Text {k}")) for k in range(9)]
    [template] = html_text.host_templates(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    vectors = {}
    for k, (_, _, html) in enumerate(rows):
        for kind, value, path, *_ in html_text.blocks(html):
            vectors.setdefault((kind, value, path), [0] * len(rows))[k] += 1
    markup = {tuple(v) for (kind, *_), v in vectors.items() if kind != "text" and all(v)}
    expected = {html_text._text_hash(path, value) for (kind, value, path), v in vectors.items() if kind == "text" and tuple(v) in markup}
    assert set(template["texts"]) == expected and len(expected) == 3


def test_columns_named_like_an_operators_own_pass_through(spark, docs, labels):
    named = docs.selectExpr("doc_id", "text", "source", "1 AS quality_rules", "2 AS `mix copy`", "3 AS fp", "4 AS `Shard`")
    assert quality_rules.keep_good_documents(named, labels).columns == named.columns
    assert simhash.keep_one_per_group(named).columns == named.columns
    sharded = sharding.assign_shards(named)
    assert [c.lower() for c in sharded.columns] == [c.lower() for c in named.columns]
    assert {r["shard"] for r in sharded.select("shard").collect()} == {""}


def test_mix_leaves_out_rows_without_words(spark):
    rows = [(k, "w " * 50, "a") for k in range(100)] + [(200, "", "a"), (201, " \n", "a"), (202, None, "a"), (203, None, None)]
    repeated = mixing.repeat_to_weights(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r["doc_id"] for r in repeated.collect()) == list(range(100))


@pytest.mark.parametrize("entries", [1 << 21, 0])
def test_only_buckets_above_the_limit_split(spark, monkeypatch, entries):
    """Few bits at a time, so that several rounds are needed; then each shard's parent must have been too large."""
    monkeypatch.setattr(sharding, "_STEP", 2)
    monkeypatch.setattr(sharding, "BROADCAST_ENTRIES", entries)
    rows = [(k, "x" * (k * 37 % 90 + 1)) for k in range(400)]
    limit, bytes_in = 300, Counter()
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), limit).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(400))
    for r in got:
        for n in range(len(r["shard"]) + 1):
            bytes_in[r["shard"][:n]] += len(r["text"])
    shards = {r["shard"] for r in got}
    assert max(map(len, shards)) > 6
    assert all(bytes_in[s] <= limit and bytes_in[s[:-1]] > limit for s in shards)


def test_components_of_near_copies_match_brute_force(spark):
    """Made-up fingerprints in chains: each differs from the next by two bits, and ends differ by more."""
    words = [f"w{k}" for k in range(400)]
    rng = np.random.default_rng(8)
    texts = []
    for _ in range(12):
        own = [str(w) for w in rng.choice(words, 300)]
        for _ in range(6):
            texts.append(" ".join(own))
            own[int(rng.integers(0, 300))] = "changed"
    docs = spark.createDataFrame([(k * 3, t) for k, t in enumerate(texts)] + [(1, None), (2, "")], "doc_id long, text string")
    values = {r["doc_id"]: r["fp"] for r in docs.join(simhash.with_fingerprint(docs).select("doc_id", "fp").distinct(), "doc_id").collect()}
    smallest = {d: d for d in values}
    for _ in values:
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= 2:
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert len(set(smallest.values())) < len(values)
    assert {r["doc_id"]: r["component_id"] for r in simhash.similar_groups(docs).collect()} == smallest


def test_pipeline_of_all_stages(spark, workdir):
    """Made-up prose, a copy, junk and a benchmark passage: each is dealt with by its stage."""
    rng = np.random.default_rng(5)

    def prose(seed):
        words = np.random.default_rng(seed).choice([a + b for a in ("ba", "lo", "mi", "ra", "te") for b in ("nd", "rs", "th", "ck", "ll", "sh")], 120)
        return "\n".join(" ".join(words[k:k + 12]).capitalize() + "." for k in range(0, 120, 12))

    rows = [(k, prose(k), "en", "ab"[k % 2], 0, "kept") for k in range(60)]
    rows += [(100, prose(3), "en", "a", 0, "kept"), (101, "BUY | NOW\n" * 30, "en", "a", 0, "kept"), (102, None, None, None, None, None)]
    passage = " ".join(str(w) for w in rng.choice([f"term{k}" for k in range(90)], 30))
    rows.append((103, prose(500)[:300] + "\n" + passage, "en", "b", 0, "kept"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, extra string").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(40)] + [(101, 0)], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    result = corpus_pipeline.run(spark, workdir)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "extra", "shard"]
    kept = {r["doc_id"] for r in result.collect()}
    assert not kept & {101, 102, 103} and len(kept & {3, 100}) <= 1
    assert len(kept & set(range(60))) >= 40


def test_classifier_updates_match_a_plain_dictionary():
    """The same follow-the-regularised-leader updates, one coordinate at a time."""
    rng = np.random.default_rng(6)
    vectors = []
    for _ in range(40):
        buckets = np.sort(rng.choice(60, int(rng.integers(1, 9)), replace=False)).astype(np.int32)
        vectors.append((buckets, rng.dirichlet(np.ones(len(buckets))), int(rng.integers(0, 2))))
    alpha, beta, l1, l2 = 2.0, 1.0, 1e-3, 1e-3
    z, n = Counter(), Counter()

    def weight(k):
        return 0.0 if abs(z[k]) <= l1 else -(z[k] - np.sign(z[k]) * l1) / ((beta + n[k] ** 0.5) / alpha + l2)

    order = np.random.default_rng(5)
    for _ in range(3):
        for k in order.permutation(len(vectors)):
            buckets, shares, label = vectors[k]
            x = dict(zip([*buckets.tolist(), "bias"], [*shares, 1.0]))
            w = {b: weight(b) for b in x}
            error = 1 / (1 + np.exp(-sum(w[b] * v for b, v in x.items()))) - label
            for b, v in x.items():
                gradient = error * v
                z[b] += gradient - ((n[b] + gradient ** 2) ** 0.5 - n[b] ** 0.5) / alpha * w[b]
                n[b] += gradient ** 2
    got = quality_classifier.train_ftrl(vectors, 3, alpha, beta, l1, l2)
    assert got.bias == pytest.approx(weight("bias"))
    assert got.buckets[:60] == pytest.approx([weight(b) for b in range(60)]) and not got.buckets[60:].any()


def test_held_out_third_is_never_learnt_from(spark, workdir):
    """Made-up labels that are right outside the held-out third and wrong inside it: scores must follow the right ones."""
    import zlib
    rows = [(k, "calm river water stone " * 9 if k % 2 else "WIN!!! CASH $$$ NOW " * 9) for k in range(300)]
    held = {k for k, _ in rows if zlib.crc32(str(k).encode()) % 3 == 1}
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(k, 1 - k % 2 if k in held else k % 2) for k, _ in rows], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    got = quality_classifier.quality_scores(spark, workdir).collect()
    assert {r["doc_id"] for r in got if r["held_out"]} == held
    assert all(r["predicted"] == r["doc_id"] % 2 for r in got)
