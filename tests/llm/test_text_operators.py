"""Text operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from convspark.llm import (
    byte_bpe, exact_copies, language, language_model, near_copies, near_vectors, packing, page_text, quality, sharding,
)
from convspark.llm.common import may_be_among, word_hashes
from convspark.llm.components import components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, source string, kept int, component_id string"
WORDS = "the of and to in that is was for with river stone light garden paper winter engine market".split()


def made_up_documents() -> list[tuple]:
    """Invented texts with copies, near copies, empty, null and very long ones; two extra columns have result names."""
    rnd = random.Random(5)
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randrange(3, 120))) for _ in range(60)]
    base = " ".join(rnd.choices(WORDS, k=150)).split()
    for i in range(25):
        copy = list(base)
        for _ in range(i % 7):
            copy[rnd.randrange(150)] = rnd.choice(["other", "word", f"new{i}"])
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0].replace(" ", "\n\t"), texts[1].upper(), "", None, " \n ", "one", "One", "a b", "!", "x " * 40_000]
    return [(i * 3, t, ["a", "b", None][min(i % 5, 2)], 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), DOCS).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def roots(nodes, links) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_word_hashes_tell_words_apart_at_any_place():
    assert (word_hashes(b"Stone river\nstone") == word_hashes(b"  stone\x0criver STONE ")).all()
    many = word_hashes(" ".join(f"w{i}" for i in range(300_000)).encode())
    assert len(np.unique(many)) == 300_000 and not len(word_hashes(None))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(90, 80), (85, 90), (7, 7), (None, 3)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 0 for i in range(1, 41)}, 85: 80, 90: 80}


def test_exact_copies_match_grouping_by_text(docs, none):
    rows = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in made_up_documents()}
    found = exact_copies.find_exact_copies(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        group = [i for i, t in rows.items() if t == rows[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(group), len(group), r["doc_id"] == min(group))
        assert r["text_sha256"] == hashlib.sha256(rows[r["doc_id"]].encode()).hexdigest()
    assert exact_copies.find_exact_copies(none).count() == 0


def test_one_of_repeated_rows_is_kept(spark):
    rows = [(2, "a  b"), (2, "a b"), (5, "a b"), (5, "c"), (None, "c"), (None, "d"), (None, "d"), (7, "e")]
    found = exact_copies.find_exact_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = sorted(((r["doc_id"], r["group_size"]) for r in found if r["kept"]), key=str)
    assert len(found) == len(rows) and kept == [(2, 3), (5, 2), (7, 1), (None, 2)]


def test_near_copies_match_all_pairs(docs, none):
    sets = {r[0]: {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))} for r in made_up_documents() for w in [words(r[1])]}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and y and 100 * len(x & y) >= 85 * len(x | y)]
    truth = roots(sets, links)
    found = near_copies.find_near_copies(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), truth[i], truth[i] == i) for i, s in sets.items()
    }
    assert near_copies.find_near_copies(none).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 32))
    rows = [(i, (base[i % 40] + rng.normal(size=32) * 0.25).tolist(), i % 3 or None) for i in range(200)]
    rows += [(300 + i, rows[i % 5][1], rows[i % 5][2]) for i in range(40)]  # equal vectors
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] * 32, 1), (904, [], 1), (905, [1.0, 0.0], 1), (906, [2.0, 0.0], 1)]
    schema = "vec_id long, embedding array<double>, label int"
    found = near_vectors.find_near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert near_vectors.find_near_vectors(spark.createDataFrame([], schema)).count() == 0
    twice = near_vectors.find_near_vectors(spark.createDataFrame(rows + rows[:20], schema)).distinct().collect()
    assert sorted(map(tuple, twice)) == sorted(map(tuple, found))
    good = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if k and (i < 900 or i > 904)}
    links = [(a, b) for a, (x, k) in good.items() for b, (y, m) in good.items() if a < b and k == m and len(x) == len(y) and x @ y >= 0.93]
    counts, truth = Counter(i for link in links for i in link), roots([r[0] for r in rows], links)
    assert links and {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {r[0]: (counts[r[0]], truth[r[0]]) for r in rows}


@pytest.mark.parametrize("n", [20_000, 1_000_000, 50_000_000])
def test_similar_vectors_share_filters_at_any_size(n):
    rng, caps = np.random.default_rng(3), near_vectors.Caps.for_vectors(n, 0.93)
    x, other = rng.normal(size=(2, 1000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    other -= (other * x).sum(axis=1)[:, None] * x
    y = 0.93 * x + np.sqrt(1 - 0.93**2) * other / np.linalg.norm(other, axis=1)[:, None]
    pairs = list(zip(near_vectors.filters_of(x, caps), near_vectors.filters_of(y, caps)))
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in pairs]) > 0.97
    if n <= 1_000_000:
        share = np.mean([len(a) for a, _ in pairs]) / (near_vectors.TABLES * caps.codes**2)
        assert share * n < near_vectors.LOAD


def test_byte_pairs_equal_the_tokenizer_and_decode_back(docs, none):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs, rnd = byte_bpe.BytePairs(ranks), random.Random(1)
    for _ in range(500):
        text = "".join(rnd.choices(["a", " ", "  ", "\n", "é", "漢", "😀", "'s", "ing", "22", "--", "aaaa", "the", "\x00"], k=rnd.randrange(40)))
        ids = pairs.encode(text)
        assert np.frombuffer(ids, dtype="<u4").tolist() == other.encode_ordinary(text) and pairs.decode(ids) == text.encode()
    texts = {r[0]: r[1] or "" for r in made_up_documents()}
    for r in byte_bpe.encode_documents(docs, path).collect():
        assert r["n_tokens"] == len(other.encode_ordinary(texts[r["doc_id"]]))
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
    assert byte_bpe.encode_documents(none, path).count() == 0


def test_packed_pieces_hold_every_id_once_and_all_sources_in_proportion(docs, none):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.pack_sequences(docs, path, length=512).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in made_up_documents():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.length.sum() == len(ids) and (own.start == own.length.cumsum() - own.length).all()
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own.itertuples())
        assert np.concatenate(own.ids.tolist()).tolist() == ids.tolist()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    lengths = ordered.groupby("sequence_id").length
    assert (ordered.offset == lengths.cumsum() - ordered.length).all()
    assert lengths.sum().max() <= 512 and lengths.sum().min() >= 512 - 6
    mixture = pieces.groupby(["sequence_id", pieces.source.fillna("-")]).length.sum().unstack()
    assert (mixture.max() - mixture.min()).max() <= 1
    assert packing.pack_sequences(none, path).count() == 0


def laid_out(mixture: packing.Mixture, sizes: np.ndarray, step: int = 7) -> np.ndarray:
    """Tokens per window and source, after a check that the pieces fill each window without gaps."""
    cells, counts = [], np.zeros((mixture.opens[-1], len(sizes)), dtype=int)
    for source, size in enumerate(sizes.tolist()):
        for first in range(0, size, step):
            at = 0
            for start, n, window, offset in mixture.place(source, first, min(step, size - first)):
                assert start == at and n > 0
                at += n
                counts[window, source] += n
                cells += [(window, offset + i) for i in range(n)]
            assert at == min(step, size - first)
    assert sorted(cells) == [(w, i) for w, n in enumerate(counts.sum(axis=1)) for i in range(n)]
    return counts


def test_small_sources_are_in_proportion_in_every_sequence():
    sizes = np.array(sorted([*range(20, 1520, 10), 1, 1, 2], reverse=True))
    counts = laid_out(packing.Mixture(sizes, [], packing.MAX_QUEUES - 1, 1024), sizes)
    assert (counts.sum(axis=0) == sizes).all() and counts.sum(axis=1).max() <= 1024
    assert np.abs(counts - sizes / len(counts)).max() < 4


def test_sources_keep_their_target_proportions_until_one_runs_dry(spark):
    sizes = np.array([3000, 9000, 6000, 2000])
    counts = laid_out(packing.Mixture(sizes, [0.5, 0.1], 4, 200), sizes)
    assert (counts.sum(axis=0) == sizes).all() and counts.sum(axis=1).max() <= 200
    assert np.abs(counts[:29] / counts[:29].sum(axis=1, keepdims=True) - [0.5, 0.1, 0.3, 0.1]).max() < 0.02
    rows = [(i, "stone river " * 50, "ab"[i % 2]) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.pack_sequences(table, path, length=100, proportions={"b": 0.8}).toPandas()
    first = pieces[pieces.sequence_id == 0].groupby("source").length.sum()
    assert pieces.length.sum() == 40 * 101 and abs(first["b"] / first.sum() - 0.8) < 0.03


def test_words_encoded_by_ranks_have_the_ids_of_the_tokenizer():
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    draw = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzABCéèßñüÉÑ!!.,-'9"
    # made up for the test: random words, and odd characters that the ranks must leave to the tokenizer
    texts = [" ".join("".join(draw.choices(letters, k=draw.randint(1, 15))) for _ in range(200)) for _ in range(100)]
    texts += ["", " ", "don't STOP,now!! a\0b \0 \1 x\1y", "ΑΣ ΣΑΣ. İstanbul e\u0301 \u212a µ×", "a\u00a0b <|endoftext|> a_b ~"]
    for text, ids in zip(texts, encoder([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_new_shard_takes_rows_only_into_itself(docs, none, spark):
    tree = sharding.even_tree(8)
    rows = sharding.assign_shards(docs, tree, sharding.with_new_region(tree)).toPandas()
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert set(rows[rows.shard != rows.grown_shard].grown_shard) <= {8}
    texts = {r[0]: (r[1] or "").encode() for r in made_up_documents()}
    assert all(r.size == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in rows.drop(columns="law").itertuples())
    heavy = [sharding.Shard(0, 0, 0, 3.0), sharding.Shard(0, 1, 1, 1.0)]
    share = spark.range(20_000).select((sharding.shard_of(F.col("id"), heavy) == 0).alias("first")).groupBy("first").count()
    assert abs({r["first"]: r["count"] for r in share.collect()}[True] / 20_000 - 0.75) < 0.02
    assert sharding.assign_shards(none, tree).count() == 0


def test_interpolation_beats_single_words_on_held_out_texts(docs, none):
    found = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    texts = {r[0]: [*words(r[1]), None] for r in made_up_documents()}
    trained = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = sum(trained.values())
    for i, text in texts.items():
        base = sum(np.log10((trained[w] + 1) / (total + len(trained) + 1)) for w in text)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["train_tokens"] == total
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(text), sum(trained[w] > 0 for w in text))
        assert found[i]["score"] < 0
    held_out = [r for r in found.values() if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert language_model.score_documents(none).count() == 0


def test_segmentations_sum_to_the_chance_of_a_word():
    pieces = ["", "a", "ab", "b", "▁", "▁a"]
    chances = np.array([[0.1], [0.2], [0.3], [0.1], [0.2], [0.1], [0.0]])
    lattice = language.Lattice({p: i for i, p in enumerate(pieces) if p}, ["ab"])
    by_hand = 0.2 * 0.2 * 0.1 + 0.2 * 0.3 + 0.1 * 0.1
    assert lattice.word_chances(chances)[0, 0] == pytest.approx(by_hand)
    used = lattice.expected(chances, np.ones((1, 1)))
    assert used[2, 0] == pytest.approx(0.2 * 0.3 / by_hand)


def test_every_segmentation_counts_in_words_of_any_length():
    index = {"a": 1, "ab": 2, "b": 3, "▁": 4, "▁a": 5, "abbaabbaabbaabba": 6}
    chances = np.array([[0.01, 0.2], [0.2, 0.1], [0.3, 0.1], [0.1, 0.4], [0.2, 0.1], [0.1, 0.05], [0.1, 0.05]])

    def by_hand(word: str, lang: int) -> Decimal:
        sums = [Decimal(1)]
        for end in range(1, len(word) + 1):
            starts = range(max(0, end - 16), end)
            own = {i: index.get(word[i:end], 0 if end - i == 1 else None) for i in starts}
            sums.append(sum(sums[i] * Decimal(chances[p, lang]) for i, p in own.items() if p is not None))
        return sums[-1].ln()

    for word in ("a", "abxba", "abba" * 7, "abba" * 900 + "x"):
        expected = [float(by_hand("▁" + word, lang)) for lang in (0, 1)]
        assert language.long_word_logs(index, word, chances) == pytest.approx(expected)
        if len(word) < 50:
            assert np.log(language.Lattice(index, [word, "b"]).word_chances(chances)[0]) == pytest.approx(expected)


def test_language_and_quality_on_held_out_rows(spark):
    """Invented words of two languages; bad texts are rows of separators (made up for the test)."""
    rnd = random.Random(3)
    parts = {"xx": ["the", "ing", "wh", "and", "ou"], "yy": ["der", "ung", "sch", "ein", "ü"]}
    rows = []
    for i in range(600):
        lang, good = ("xx", "yy")[i % 2], i % 3 > 0
        text = (" " if good else " | ").join("".join(rnd.choices(parts[lang], k=2)) for _ in range(rnd.randrange(20, 90)))
        rows.append((i, text, lang, int(good)))
    rows += [(900, None, "xx", 1), (901, "12 !", None, None), (902, "", "yy", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    train = table.where("doc_id < 400")
    model = language.fit_language_model(train.select("doc_id", "text", "lang"), os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    found = {r["doc_id"]: r for r in language.identify_language(table, model).collect()}
    assert all(found[i]["lang_pred"] == found[i]["lang"] and 0.5 <= found[i]["score"] <= 1 for i in range(400, 600))
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {language.UNDETERMINED}
    fitted = quality.fit_quality_model(table.select("doc_id", "text"), train.select("doc_id", "quality"))
    scored = quality.score_quality(table, fitted).where("doc_id between 400 and 599").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.95
    nothing = quality.fit_quality_model(table, train.where("quality = 1").select("doc_id", "quality"))
    assert quality.score_quality(table, nothing).agg({"score": "min"}).first()[0] > 0.9


def test_number_signs_are_no_letters():
    assert language.words_of("½ ² 12 _") == [] and language.words_of("Ab² c½d") == ["ab", "c", "d"]


@pytest.mark.parametrize("n", [0, 1, 3, 12, 40])
def test_quality_of_few_short_labelled_texts(spark, n):
    """Invented texts, as few as none of a class; both tables have a column that the other one has too."""
    rows = [(i, "good stone river light" if i % 2 else "%% ## %% ##" + str(i), 9) for i in range(2 * n)]
    docs = spark.createDataFrame([*rows, (990, None, 9), (991, "river " * 50_000, 9)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(2 * n)], "doc_id long, quality int, text string")
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels)).collect()
    assert len(scored) == len(rows) + 2 and all(0 <= r["score"] <= 1 for r in scored)
    if n == 40:
        assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in scored if r["doc_id"] < 80]) > 0.9


def test_whole_texts_teach_quality(spark):
    """Invented texts whose classes differ only after their first 9,000 characters."""
    rnd = random.Random(6)
    tails = [["".join(rnd.choices(letters, k=12)) for _ in range(300)] for letters in ("abcdefgh", "stuvwxyz")]
    rows = [(i, " ".join(rnd.choices(WORDS, k=1800) + rnd.choices(tails[i % 2], k=300)), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score_quality(docs.drop("quality"), quality.fit_quality_model(docs, docs)).collect()
    assert np.mean([(r["score"] > 0.5) == r["doc_id"] % 2 for r in scored]) > 0.95


def test_main_text_keeps_the_article_and_drops_what_surrounds_it(spark, monkeypatch):
    notice = "this site uses small files to remember what you like best"
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div>"
        "<article><header><h1>Title &amp; more</h1></header><p><b>One\n two<br><p>Three<script>var a='</p>';</script></p>"
        "<section class='comments'><p>First!</p></section></article><form>Search</form><footer>&copy; x</footer>"
    )
    plain = "<body><div>%s</div><div>unique words of page %d</div></body>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", ""), (4, "http://a.example/3", "<nav>x</nav>")]
    rows += [(10 + i, f"http://b.example/{i}", plain % (notice, i)) for i in range(5)]
    found = {r["page_id"]: r for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1]["text"] == "Title & more\nOne two\nThree" and found[1]["n_chars"] == len(found[1]["text"])
    assert [found[i]["text"] for i in (2, 3, 4)] == ["", "", ""]
    assert [found[10 + i]["text"] for i in range(5)] == [f"unique words of page {i}" for i in range(5)]


def test_an_article_stays_whatever_the_names_around_it():
    article = "<article><p>Kept</p><div class='comments'><article>First!</article></div></article>"
    for page in ("<div class='no-sidebar'>%s</div>", "<div id='search-page'><main>%s</main></div>", "<main><div class='no-sidebar'>%s</div></main>"):
        assert page_text.page_blocks(page % article + "<div class='sidebar'>Gone</div>") == [("Kept", page_text.ARTICLE)]
    assert page_text.page_blocks(f"<nav>{article}</nav><div hidden>{article}</div>") == []


def test_repeated_runs_are_cut_out_of_blocks_with_words_of_their_own(spark):
    notice = "this site uses small files to remember what you like best"
    rows = [(i, f"http://c.example/{i}", f"<div>page{i} {notice} seen{i} times</div><div>story{i}</div>") for i in range(5)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"page{i} seen{i} times\nstory{i}" for i in range(5)}


def test_runs_are_counted_over_all_streams_of_a_host(spark, monkeypatch):
    monkeypatch.setattr(page_text, "PAGES_TOGETHER", 2)
    notice = "<div>this site uses small files to remember what you like best</div>"
    rows = [(i, f"http://d.example/{i}", f"{notice * (i % 8 == 0)}<div>story{i}</div>") for i in range(32)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"story{i}" for i in range(32)}


def test_markup_decides_only_where_an_article_holds_most_words(spark):
    notice = "<p>this site uses small files to remember what you like best</p>"
    rows = [(i, f"http://e.example/{i}", f"<main>{notice}<p>story {i} goes on</p></main><div>tail{i}</div>") for i in range(5)]
    rows += [(9, "http://f.example/", "<article>Read next</article><div>A much longer story beside it</div>")]
    # one page that was fetched three times, which is no notice
    rows += [(20 + i, "http://g.example/", "<div>one two three four five six seven eight nine</div>") for i in range(3)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {i: f"story {i} goes on" for i in range(5)} | {9: "Read next\nA much longer story beside it"}
    assert {r["page_id"]: r["text"] for r in found} == expected | {20 + i: "one two three four five six seven eight nine" for i in range(3)}


def test_a_notice_on_most_pages_is_cut_out_of_articles(spark, monkeypatch):
    notice, quotation = "this site uses small files to remember what you like best", "a line that some of the stories quote word for word"
    page = "<article><p>story %d</p>%s<p>goes on %d</p></article>"
    rows = [(i, f"http://h.example/{i}", page % (i, f"<p>{notice}</p>" + f"<p>{quotation}</p>" * (i % 3 == 0), i)) for i in range(30)]
    expected = {i: f"story {i}\n" + f"{quotation}\n" * (i % 3 == 0) + f"goes on {i}" for i in range(30)}
    for together in (500, 15):
        monkeypatch.setattr(page_text, "PAGES_TOGETHER", together)
        found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        assert {r["page_id"]: r["text"] for r in found} == expected


def test_suffixes_are_sorted_by_the_words_of_a_repeat():
    rng = np.random.default_rng(5)
    for n in (0, 7, 8, 300):
        words, pages = rng.integers(0, 2, n).astype(np.uint64), np.sort(rng.integers(0, 4, n))
        suffixes, ranks = page_text.sorted_suffixes(words, pages)
        length = page_text.REPEATED_WORDS
        runs = {i: tuple(words[i : i + length]) for i in range(n - length + 1) if pages[i] == pages[i + length - 1]}
        assert suffixes.tolist() == sorted(runs, key=lambda i: (runs[i], i))
        equal = [runs[i] == runs[j] for i, j in zip(suffixes, suffixes[1:])]
        assert equal == (ranks[1:] == ranks[:-1]).tolist()


def test_an_empty_table_of_pages_gives_no_texts(spark):
    assert page_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_the_bit_table_passes_every_id_in_it(spark):
    ids, others = spark.range(0, 3000, 3), spark.range(3000)
    passed = {r["id"] for r in others.where(may_be_among(ids)(others["id"])).collect()}
    assert set(range(0, 3000, 3)) <= passed and len(passed) < 1100
