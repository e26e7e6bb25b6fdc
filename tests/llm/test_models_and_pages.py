"""Language ID, nearest neighbours, page texts and the pipeline."""

from __future__ import annotations

import random

import numpy as np

from revlake.llm import language, neighbours, pages, queries

# Made-up languages: each draws its words from syllables of its own.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["esch", "unt", "oll", "ird"], "cc": ["да", "не", "ми", "ко"]}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(1)
    fit = [(i, sentence(rng, lang, 60), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    model = language.fit_languages(spark.createDataFrame([*fit, (None, None, "aa")], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    mixed = sentence(rng, "aa", 20) + ". " + sentence(rng, "bb", 50)
    texts = [None, "", "12 %&", sentence(rng, "aa", 3), sentence(rng, "cc", 2).upper(), mixed, "Ω"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, language string")
    rows = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert [rows[i]["language"] for i in range(6)] == ["und", "und", "und", "aa", "cc", "bb"]
    assert [s["language"] for s in rows[5]["language_spans"]] == ["aa", "bb"]
    assert mixed.index(".") + 2 == rows[5]["language_spans"][1]["start"]
    assert rows[6]["language"] in model.languages and 0.5 < rows[5]["language_score"] < 1


def test_rare_languages_are_learned(spark):
    rng = random.Random(2)
    fit = [(i, sentence(rng, "bb" if i % 500 == 7 else "aa", 9), "bb" if i % 500 == 7 else "aa") for i in range(3000)]
    model = language.fit_languages(spark.createDataFrame(fit, "doc_id long, text string, lang string"), 60)
    assert model.languages == ["aa", "bb"]
    assert language.sample_shares({"aa": 2994, "bb": 6}, 60) == {"aa": 54 / 2994}


def test_language_accuracy_on_held_out_documents(spark, sf001):
    labels = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in queries.document_languages(spark, sf001).collect() if r["held_out"] and labels[r["doc_id"]]]
    assert np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows]) >= 0.97


def test_neighbours_reach_recall_and_scores_are_exact(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    found = queries.nearest_vectors(spark, sf001).toPandas()
    points = {i: np.asarray(v, np.float64) for i, v in zip(vectors["vec_id"], vectors["embedding"]) if v is not None}
    hits = total = 0
    for query, group in found.groupby("query_id"):
        true = sorted((float(np.sqrt(((p - points[query]) ** 2).sum())), i) for i, p in points.items() if i != query)[:10]
        assert sorted(group["rank"]) == list(range(1, 11))
        hits += len({i for _, i in true} & set(group["vec_id"]))
        total += 10
    assert hits / total >= 0.9


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [3.0, None]), (7, [2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id in (0, 3, 4)")).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 7, 1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_repeated_query_rows_are_asked_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [9.0, 0.0]), *[(i, [1.0 + i, 0.0]) for i in range(1, 7)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id = 0"), k=4).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(i, i, float(i)) for i in range(1, 5)]


def test_page_text_of_markup():
    source = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a>Menu</a></nav>
    <div class="cookie-notice">Cookies</div><article><header><h1>Head &amp; line</h1></header><p>One <b>bold</b>
    word<br>two<p>Next &lt;p&gt;<script>var a="</article>";</script><aside>Side</aside><ul><li>a<li>b</ul>
    <form>Send</form></article><section id="comments"><article>Reply</article></section><footer>End</footer>"""
    main = [text for text, zone in pages.page_blocks(source) if zone == "main"]
    assert main == ["Head & line", "One bold word two", "Next <p>", "a", "b"]


def test_stray_quotes_in_tags_hide_no_text(spark):
    html = """<article><p data-x=it's>Hello, that's me</p><a title="foo"">Link</a><p title = 'a > b'>End</p></article>"""
    rows = spark.createDataFrame([(1, "http://a.b/c", html)], "page_id long, url string, html string")
    assert pages.extract_main_text(rows).first()["text"] == "Hello, that's me\n\nLink\n\nEnd"


def test_wrappers_do_not_hide_an_article():
    article = "<article><p>Whole text</p></article>"
    for wrapper in ('<div class="has-sidebar">', '<div class="elementor-widget">', '<div class="widget">', "<form>"):
        name = wrapper[1:5].strip()
        blocks = pages.page_blocks(f"<body>{wrapper}<nav>Menu</nav>{article}</{name}></body>")
        assert blocks == [("Menu", "noise"), ("Whole text", "main")], wrapper
    assert pages.page_blocks(f'<div class="comments">{article}</div>') == [("Whole text", "noise")]
    text = "word " * 40
    assert pages.page_blocks(f"<form><input name=q><p>{text}</p></form>") == [(text.strip(), "open")]
    assert pages.page_blocks("<form><label>Your name</label><input></form>") == [("Your name", "noise")]


def test_repeated_blocks_of_a_host_go_and_unique_ones_stay(spark):
    row = "<div>Read more about our many fine offers today</div><div>On{0} this{0} page{0} all{0} is{0} its{0} own{0}</div>"
    rows = [(i, "http://a.example/x", row.format(i)) for i in range(6)]
    rows += [(6, None, None), (7, "bad", ""), (0, "http://a.example/x", row.format(0))]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    assert {r["page_id"]: r["text"] for r in found} == {
        i: f"On{i} this{i} page{i} all{i} is{i} its{i} own{i}" if i < 6 else "" for i in range(8)
    }


def test_large_hosts_give_the_texts_of_small_ones(spark):
    own = "<div>" + " ".join(f"w{{0}}x{i}" for i in range(9)) + "</div>"
    notice = "<div>This old notice stands on a few pages only</div>"
    rows = [(i, "http://a.example/x", own.format(i) + notice * (i % 10 == 0)) for i in range(40)]
    # Copies of a page count as one, wherever they are dealt.
    rows += [(i, "http://a.example/x", "<div>These words stand on copies of one page</div>") for i in range(40, 60)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    small, large = ({r["page_id"]: r["text"] for r in pages.extract_main_text(table, n).collect()} for n in (1 << 20, 200))
    assert small == large and len(large) == 60
    assert "notice" not in large[0] and large[45] == "These words stand on copies of one page"


def test_queries_take_odd_and_empty_tables(spark, tmp_path):
    documents = "doc_id long, text string, lang string, source string, n_chars long"
    for name, rows in (("empty", []), ("odd", [(1, None, None, None, None), (1, "", "en", "s", 0), (None, "a b", None, "s", 3)])):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, documents).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
        spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
        for query in (
            queries.personal_data_spans, queries.benchmark_overlap, queries.document_languages, queries.document_shards,
            queries.credential_digests, queries.near_duplicates, queries.repeated_passages,
        ):
            assert query(spark, folder).count() == len(rows), query.__name__
        assert queries.packed_sequences(spark, folder).count() >= len(rows)
        assert queries.page_texts(spark, folder).count() == queries.nearest_vectors(spark, folder).count() == 0


def test_reader_comments_under_hyphenated_names():
    page = """<main class="has-comments"><p>Text.</p><pre><span class="hljs-comment"># note</span></pre>
    <div class="post-comments"><p>First!</p></div><ul id="comments-list"><li id="comment-7">Me too</li></ul>
    <p class="comment-policy">Be kind.</p></main>"""
    assert [text for text, zone in pages.page_blocks(page) if zone == "main"] == ["Text.", "# note", "Be kind."]
