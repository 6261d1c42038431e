"""Corpus operators against brute force on small rows built here, odd rows included.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (archives, decontamination, embeddings, languages, minhash, mixing, phrases, quality, repair, repeats,
                            token_store, toxicity, transcripts)

DOCS = "doc_id long, text string, lang string, source string, class string, key long"


def words(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(400)], k=count))


@pytest.fixture(scope="module")
def rows():
    base, long = words(1, 60), words(2, 9000)
    return [
        (1, base), (2, base), (2, base), (3, base + " end"), (4, base.upper()), (5, words(3, 80)),
        (6, words(3, 80)[:150] + " x " + words(4, 30)), (7, None), (8, ""), (9, " \n\t"), (10, "one"), (11, "one"),
        (12, "two words"), (None, base + " tail"), (13, long), (14, "é" * 60), (15, "ß " + "é" * 60), (16, "ab" * 200),
        (17, "x" + "ab" * 100), (18, words(5, 12)), (18, words(6, 12))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", None if n % 5 == 0 else f"s{n % 3}", "x", n)
                                  for n, (i, t) in enumerate(rows)], DOCS)


def plain(text: str | None) -> list[str]:
    return "".join(c.lower() if c.isascii() else c for c in text or "").split()


def groups(ids: list, links: list[tuple[int, int]]) -> list:
    root = list(range(len(ids)))
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    known = lambda r: [i for i, other in zip(ids, root) if other == r and i is not None]
    return [min(known(r), default=None) for r in root]


def test_contamination_matches_brute_force(spark, docs, rows):
    items = [(1, words(1, 60)), (2, "Two, words!"), (3, None), (4, "..."), (None, words(5, 12)), (10, words(1, 60))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        own = [w.decode() for w in decontamination.words_of((text or "").encode())]
        for i in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    expected = []
    for doc, text in rows:
        own, hit, found = [w.decode() for w in decontamination.words_of((text or "").encode())], set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        expected.append((doc, len(own), len(hit), sorted(str(i) for i in found if i is not None)))
    for block in (1 << 20, 300):
        got = decontamination.find_contamination(docs, benchmark, block_bytes=block).collect()
        assert sorted(((r.doc_id, r.n_words, sum(s.past - s.first for s in r.spans), r["items"]) for r in got), key=str) \
            == sorted(expected, key=str)
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where(F.size("spans") > 0).count() == 0
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(not n for _, _, n, _ in expected)


def test_near_duplicates_match_brute_force(docs, rows):
    sets = []
    for _, text in rows:
        own = plain(text)
        sets.append({tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))} if own else set())
    links = [(a, b) for a, b in combinations(range(len(rows)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    names = groups([i for i, _ in rows], links)
    got = minhash.group_near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) \
        == sorted(((i, len(s), n) for (i, _), s, n in zip(rows, sets, names)), key=str)
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    filled = {n for n, s in zip(names, sets) if s}
    assert kept.where("trim(text) rlike '[^ \\n\\t]'").count() >= len(filled)
    assert kept.where("doc_id in (7, 8, 9)").count() == 3


def test_different_texts_without_own_ids_are_all_kept(spark):
    own = [(None, words(n, 30)) for n in range(20, 24)] + [(5, words(n, 30)) for n in range(30, 34)]
    copies = [(None, own[0][1] + " end"), (5, own[4][1].upper()), (9, own[5][1])]
    df = spark.createDataFrame(own + copies, "doc_id long, text string")
    kept = [(r.doc_id, r.text.lower().removesuffix(" end")) for r in minhash.drop_near_duplicates(df).collect()]
    assert sorted(kept, key=str) == sorted(own, key=str)


def without_repeats(rows: list[tuple]) -> list[tuple]:
    last = max(i for i, _ in rows if i) + 1
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for doc, text in texts:
        for at in range(len(text) - 49):
            key = text[at:at + 50]
            first[key] = min(first.get(key, last), doc or last)
    expected = []
    for doc, text in texts:
        gone = np.zeros(len(text) + 2, dtype=bool)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < (doc or last):
                gone[at + 1:at + 51] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        expected.append((doc, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
    return sorted(expected, key=str)


def test_repeats_match_brute_force(docs, rows):
    for size in (repeats.PARTITION_BYTES, 4000):
        got = repeats.remove_repeats(docs, partition_bytes=size).collect()
        assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) \
            == without_repeats(rows)


def test_passage_of_all_documents_is_dealt_over_partitions(spark):
    rows = [(n, words(n, 12) + " " + words(7000, 20) + " " + words(n + 500, 12)) for n in range(1, 301)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeats.remove_repeats(df, partition_bytes=4000).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == without_repeats(rows)
    keyed = df.select("doc_id", F.col("doc_id").alias("doc"), F.crc32("text").alias("mark"), F.col("text").cast("binary").alias("text"))
    dealt = repeats.deal_stretches(keyed, sum(len(t) for _, t in rows), repeats.PASSAGE, 4000).where("not settled")
    sizes = [r.n for r in dealt.groupBy("part").agg(F.sum("n").alias("n")).collect()]
    assert max(sizes) < len(rows) / 4 < sum(sizes)


def test_deep_shallow_order():
    keys = np.random.default_rng(0).integers(0, 3, (30_000, 7)).astype(np.uint64)
    order, group = repeats.deep_shallow_sort(keys)
    found = list(map(tuple, keys[order]))
    assert found == sorted(map(tuple, keys)) and group[-1] + 1 == len(set(found))


def test_near_vectors_match_brute_force(spark):
    random_rows = np.random.default_rng(1)
    centre = random_rows.normal(size=(40, 16))
    near = np.concatenate([centre, centre[:20] + random_rows.normal(size=(20, 16)) * 0.05,
                           centre[0] + random_rows.normal(size=(300, 16)) * 0.02, centre[1:2], 3 * centre[1:2]])
    vectors = [list(map(float, v)) for v in near] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    names = groups(list(range(len(vectors))), [(int(a), int(b)) for a, b in zip(*np.nonzero(linked)) if a < b])
    counts = [*linked.sum(axis=1).tolist(), *[0] * 6]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = embeddings.group_near_vectors(table, block=64).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in got] == list(zip(counts, names))


def test_mixture_meets_its_targets(docs, rows):
    plan = mixing.plan_mixture(docs)
    got = plan.collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in got)
    by_source = {}
    for r in got:
        by_source.setdefault((r.source, r.target), []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_source.items())
    total = sum(len(plain(t)) for _, t in rows)
    assert sum(target for _, target in by_source) == pytest.approx(1.5 * total)
    again = mixing.plan_mixture(docs.repartition(5))
    assert again.exceptAll(plan).count() == 0 and plan.exceptAll(again).count() == 0
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixing.plan_mixture(docs.limit(0)).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "https://www.b.example/x#top", "<p>é\r\n\r\nWARC/1.1\r\n"), (2, "http://a.example/?q", "same"),
             (3, None, "same"), (4, "http://a.example/\nx", None), (5, "b", ""), (None, "c", "same"), (3, "d", "own")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("run", F.lit("clash"))
    got = archives.archive_pages(df).collect()
    top = {}
    for page, _, html in pages:
        top[html or ""] = max(top.get(html or "", 0), page or 0)
    assert sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got), key=str) == sorted(
        ((p, len((h or "").encode()), *(("response", None) if top[h or ""] == p else ("revisit", top[h or ""])))
         for p, _, h in pages), key=str)
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)


def test_loser_tree_merges_runs():
    runs = [sorted(random.Random(n).choices(range(50), k=n)) for n in (0, 7, 1, 12, 5)]
    runs = [[(v,) for v in run] for run in runs]
    assert list(archives.LoserTree(runs)) == sorted(v for run in runs for v in run)
    assert list(archives.LoserTree([])) == []


def test_tokens_round_trip(docs, rows):
    import os

    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    folder = token_store.write_tokens(docs, path)
    stored = token_store.read_tokens(docs.sparkSession, folder).orderBy("place").collect()
    expected = []
    for doc, text in rows:
        own = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        expected.append((doc, own))
    assert sorted(((r.doc_id, bytes(r.ids)) for r in stored), key=str) == sorted(expected, key=str)
    order = [-1 if r.doc_id is None else r.doc_id for r in stored]
    assert order == sorted(order)
    start = 0
    for r in sorted(token_store.describe_tokens(docs.sparkSession, folder).collect(), key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    assert {r.ids_crc32 for r in token_store.describe_tokens(docs.sparkSession, folder).collect()} == {
        zlib.crc32(own) for _, own in expected}


def test_word_encoder_equals_whole_texts():
    import os

    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)
    encoder = token_store.WordEncoder(path)
    texts = ["It's THE end..  of\n\nit, isn't it?!", "İstanbul ΣΑΣ é ½x²", "<|endoftext|> a b\tc 123 x1.", "",
             "one <|endoftext|> two", "a<|startoftext|>b.<|endoftext|>,", "<|endoftext|>\n<|EndOfText|> <|end oftext|>", "…“q”", "ÀÉ,é."]
    whole = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(i, dtype="<u4").tolist() for i in encoder.encode(texts)] == whole


def test_word_encoder_asks_once_for_each_word(monkeypatch):
    """However many texts there are, the tokenizer sees each of their words once."""
    import os
    encoder = token_store.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE))
    asked = []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            asked.append(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encoder, "speller", Counting(encoder.speller))
    monkeypatch.setattr(encoder, "tokenizer", Counting(encoder.tokenizer))
    one, *others = encoder.encode(["The sea, the sea; THE SEA 42"] * 500)
    assert set(others) == {one}
    assert sorted(word for texts in asked for text in texts for word in text.split()) == [",", "42", ";", "sea", "the"]


def test_levenshtein_automaton_accepts_one_edit():
    trie = toxicity.LexiconTrie(["stupid", "idiot"])
    near = ["stupid", "stupd", "stuupid", "stupib", "sidiot", "idio", "dtupid"]
    assert all(trie.near(w) for w in near)
    assert not any(trie.near(w) for w in ["stup", "tsupid", "idol", "", "stupidest"])


def test_toxicity_learns_terms_and_spares_quotations(spark):
    # Made-up insults stand in for real ones.
    texts = [(n, words(n, 40) + (" you grobnik " + words(n + 500, 5) if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(400)]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    extra = spark.createDataFrame([(1001, "you gobnik " + words(1, 9)), (1002, words(3, 9)), (1003, None), (1004, "")],
                                  "doc_id long, text string")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(df.select("doc_id", "text").union(extra), df).collect()}
    assert all(scored[n].predicted == toxic for n, _, toxic in texts)
    assert scored[1002].predicted == scored[1003].predicted == scored[1004].predicted == 0
    assert toxicity._features(b'he said "you grobnik" to me', toxicity.LexiconTrie(["grobnik"]).match)[:3] \
        == [0.0, 0.0, np.log1p(1)]
    assert toxicity.score_toxicity(extra, df.limit(0)).where("score > 0").count() == 0


def test_lexicon_counts_documents_and_spares_their_quotations(spark):
    # Made-up insults stand in for real ones; clean documents quote the first and sometimes report the second.
    texts = []
    for n in range(400):
        toxic = n % 4 == 0
        own = " you grobnik and you flumpet " if toxic else ' you said "you grobnik" ' if n % 4 == 1 else " you "
        report = " called flumpet " if n % 16 == 3 else " "
        texts.append((n, words(n, 40) + own + words(n + 500, 5) + report, int(toxic)))
    # Near copies of one toxic document.
    texts += [(n, words(999, 60) + f" zanzig {n}", 1) for n in range(400, 440)]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    lexicon = toxicity.LexiconTrie(toxicity.learn_lexicon(df.select("doc_id", "text"), df.select("doc_id", "toxic")))
    assert [lexicon.match(w) for w in (b"grobnik", b"flumpet", b"you", b"said", b"zanzig")] == [2, 2, 0, 0, 0]


def test_quality_separates_and_shrinks(spark):
    texts = [(n, "BUY NOW!! " * 30 if n % 3 == 0 else words(n, 80) + ".", int(n % 3 != 0), "site" if n < 290 else "rare")
             for n in range(300)]
    df = spark.createDataFrame(texts, "doc_id long, text string, quality int, source string").withColumn("lang", F.lit("en"))
    got = {r.doc_id: r for r in quality.score_quality(df, df).collect()}
    assert all(got[n].keep == bool(good) for n, _, good, _ in texts)
    assert 0 < got[295].host_share < 1
    unlabelled = quality.score_quality(df, df.limit(0))
    assert unlabelled.where("keep").count() == 300 and quality.score_quality(df.limit(0), df).count() == 0
    assert quality.keep_good_documents(df, df).columns == df.columns


def test_transcripts_in_pieces_equal_whole(spark, monkeypatch):
    # Made-up chats between a user and an assistant, the last one without markers.
    talk = [("user", ["User: hello?", "more"]), ("assistant", ["Assistant: yes", "", "and"]), ("user", ["User: why?"])] * 4
    lines = [(conv, role, at == 0, text) for conv in range(6) for role, block in talk for at, text in enumerate(block)]
    count = len(lines) // 6
    table = spark.createDataFrame([(conv, n % count, text, role, opens) for n, (conv, role, opens, text) in enumerate(lines)],
                                  "conv_id long, line_no long, text string, role string, opens boolean")
    model = transcripts.fit_speaker_model(table)
    odd = spark.createDataFrame([(None, None, None), (99, 0, "")], "conv_id long, line_no long, text string")
    given = table.select("conv_id", "line_no", "text").union(odd)
    whole = transcripts.parse_transcripts(given, model).collect()
    monkeypatch.setattr(transcripts, "PIECE_LINES", 3)
    assert sorted(transcripts.parse_transcripts(given, model).collect(), key=str) == sorted(whole, key=str)
    first = sorted((r for r in whole if r.conv_id == 0), key=lambda r: r.turn)
    assert [r.role for r in first] == [role for role, _ in talk] and first[0].text == "hello?\nmore"


def cheapest_by_dijkstra(turns: str) -> tuple[int, str]:
    """Cost and edits for the turns of ``repair.search_edits``, tried in order of cost, then of spelling."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, role = heapq.heappop(heap)
        if at == len(turns) and role in ("", "a"):
            return cost, edits
        if (at, role) in seen:
            continue
        seen.add((at, role))
        for after in follow[role]:
            if after != "s":
                heapq.heappush(heap, (cost + 3, edits + "I", at, after))
            if at < len(turns) and turns[at] != "-":
                extra = 3 if turns[at].isupper() else 0
                if turns[at].lower() == after:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, after))
                elif after != "s":
                    heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, after))
        if at < len(turns):
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, role))


def test_edits_are_the_cheapest():
    chance = random.Random(3)
    for size in [*range(13)] * 20 + [13, 20, 37] * 15:
        turns = "".join(chance.choices("uauaUAsSxX--", k=size))
        cost, edits = repair.cheapest_edits(turns)
        assert (cost, "".join(c for e in edits for c in e if c.isupper())) == cheapest_by_dijkstra(turns), turns


def test_conversations_are_repaired(spark):
    # Made-up chats with deliberate faults.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (2, 0, "user", "Hi!"),
            (2, 0, "user", "Hi!"), (2, 3, "user", "cut of"), (3, None, None, None), (None, 1, "assistant", "Yes."), (None, None, "user", "No?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x"))
    known = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_summary(turns, known).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (2, 0, 1, 1, 2, 10, "KDR", digest("user:Hi!\nassistant:cut of")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")), 4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:No?\nassistant:Yes."))}
    assert repair.repair_summary(turns.limit(0), known.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    test = F.col("doc_id") % 3 == 0
    told = languages.tell_languages(docs.where(test), languages.fit_languages(docs.where(~test)))
    both = told.join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (both.lang == both.lang_pred).mean() > 0.98 and both.score.between(0, 1).all()


def test_language_of_odd_rows(spark, docs):
    labelled = spark.createDataFrame([(1, "der die das und", "de"), (2, "the and of that", "en"), (3, None, "fr"), (4, "12", "fr"), (5, "le la", None)],
                                     "doc_id long, text string, lang string")
    model = languages.fit_languages(labelled)
    assert model.languages == ["de", "en"]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " 1.2 "), (4, "the dog and that"), (4, "das und die"), (None, "яблоко")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in languages.tell_languages(odd, model).collect()))
    assert got == [(0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "en")]
    assert languages.fit_languages(labelled.limit(0)) is None
    assert {r.lang_pred for r in languages.tell_languages(odd, None).collect()} == {"und"}
    assert languages.tell_languages(odd.limit(0), model).count() == 0


def plain_collocations(rows, longest: int, least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i:i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        ranked = []
        for p, a in phrases.items():
            if not longer[p] or 100 * longer[p] < 50 * a:
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 3, 20)])
def test_collocations_match_brute_force(spark, longest, least, top):
    chance = random.Random(8)
    pick = lambda: "".join(chance.choice(["New York", "new", "York", "a b c d", "é", "ß", "x", "y"]) + chance.choice([" ", " ", "\t", ". ", "\n"])
                           for _ in range(chance.randint(0, 40)))
    rows = [(pick(), chance.choice(["en", "de", None])) for _ in range(300)] + [(None, "en"), ("", "fr"), ("a b " * 3000, "en")] * 2
    docs = spark.createDataFrame([(None if i % 9 == 0 else i, *row, "x") for i, row in enumerate(rows)],
                                 "doc_id long, text string, lang string, phrase string")
    got = sorted(map(tuple, phrases.mine_collocations(docs, longest, least, top).collect()))
    assert got and got == plain_collocations(rows, longest, least, top)


def test_no_documents_have_no_collocations(spark, docs):
    assert phrases.mine_collocations(docs.limit(0)).count() == 0


def test_quotation_marks_pair_within_a_line():
    # Invented insult words.
    quoted = b'He said "' + b"word " * 60 + b'zork" and left.'
    assert b"zork" in toxicity._split(quoted)[1] and b"zork" not in toxicity._split(quoted)[0]
    after = b'She wrote "' + b"word " * 60 + b'" to you zork "at last".'
    assert b"zork" in toxicity._split(after)[0] and b"zork" not in toxicity._split(after)[1]
    assert b"zork" in toxicity._split(b'an open " mark\nzork "')[0]


def test_automaton_agrees_with_edit_distance():
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    chance = random.Random(4)
    make = lambda: "".join(chance.choices("abc", k=chance.randint(5, 8)))
    terms = {make() for _ in range(60)}
    trie = toxicity.LexiconTrie(terms)
    for word in (make() for _ in range(600)):
        assert trie.near(word) == any(distance(word, t) <= 1 for t in terms), word
