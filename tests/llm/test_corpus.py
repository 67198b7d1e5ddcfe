"""Corpus operators against plain computations over small made-up documents."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelpline.llm import decontamination, lines, near_duplicates, packing, pii, quality, recompression, suffixes, token_files, warc
from kelpline.llm.components import components
from kelpline.llm.store import new_folder
from kelpline.llm.tokens import WordEncoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def words(text) -> list[str]:
    return WORD.findall(text or "")


def made_up_texts() -> dict[int, str | None]:
    """Texts that share passages, with runs of one word, and null, empty and blank ones."""
    r = random.Random(7)
    base = [r.choice("abcdefé") * r.randrange(1, 4) for _ in range(400)]
    texts: dict[int, str | None] = {}
    for i in range(50):
        a = r.randrange(300)
        own = [f"w{r.randrange(90)}" for _ in range(r.randrange(60))]
        texts[i] = " ".join(base[a : a + r.randrange(100)] + ["a"] * r.randrange(80) + own + base[: r.randrange(120)])
    texts |= {50: None, 51: "", 52: " ".join(base), 53: " \t\n ", 54: "x" * 49, 55: "x" * 51, 56: " ".join(base)}
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The extra columns have names that the operators use themselves.
    rows = [(i, t, "en", i, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row int, n_lines string").repartition(5)


def repeated(sequences: dict, size: int) -> dict[int, set[int]]:
    """Places covered by a window that also stands in a document with a smaller number."""
    first: dict = {}
    for i in sorted(sequences):
        for k in range(len(sequences[i]) - size + 1):
            first.setdefault(tuple(sequences[i][k : k + size]), i)
    return {i: {p for k in range(len(s) - size + 1) if first[tuple(s[k : k + size])] < i for p in range(k, k + size)} for i, s in sequences.items()}


def test_passages_of_earlier_documents_go(documents, texts):
    split = {i: words(t) for i, t in texts.items()}
    gone = repeated(split, 50)
    want = {i: (len(w), len(gone[i]), " ".join(x for k, x in enumerate(w) if k not in gone[i])) for i, w in split.items()}
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in recompression.drop_repeated_passages(documents).collect()}
    assert got == want
    assert sum(n for _, n, _ in got.values()) > 1000


def test_strings_of_earlier_documents_go(documents, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    gone = repeated(data, 50)
    spans = {i: sum(k - 1 not in g for k in g) for i, g in gone.items()}
    want = {i: (len(b), len(gone[i]), spans[i], bytes(x for k, x in enumerate(b) if k not in gone[i])) for i, b in data.items()}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.content)) for r in suffixes.drop_repeated_strings(documents).collect()}
    assert got == want


def test_rows_with_equal_numbers_keep_their_text(spark):
    text = " ".join(f"w{k}" for k in range(80))
    df = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.n_removed) for r in recompression.drop_repeated_passages(df).collect())
    assert got == [(1, 0), (1, 0), (99, 80)]


def test_near_duplicates_match_all_pairs(spark):
    r = random.Random(3)
    rows: dict[int, str | None] = {}
    for group in range(12):
        base = [f"g{r.randrange(500)}" for _ in range(r.choice([2, 4, 8, 30, 200]))]
        for _ in range(r.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = f"e{r.randrange(500)}"
            rows[len(rows)] = " ".join(copy)
    rows |= {len(rows): None, len(rows) + 1: "", len(rows) + 2: "One TWO", len(rows) + 3: "one two"}
    sets = {}
    for i, t in rows.items():
        w = words((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    label = {i: i for i in rows}
    links = [(a, b) for a in rows for b in rows if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[b]]
    for _ in rows:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in near_duplicates.near_duplicates(df, 3, 85).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in rows}


def test_short_texts_edited_step_by_step_stay_together(spark):
    rows, first = [], {}
    for group in range(10):
        for i in range(120):  # each text drops the first word of the one before and adds one
            first[len(rows)] = group * 120
            rows.append((len(rows), " ".join(f"g{group}w{k}" for k in range(i, i + 20))))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {x.doc_id: x.component_id for x in near_duplicates.near_duplicates(df, 3, 85).collect()} == first


@pytest.mark.parametrize("percent", [80, 85])
def test_signatures_just_at_the_threshold_are_candidates(percent):
    r, pairs, size = np.random.default_rng(2), 4000, 1000
    codes = r.integers(0, 2**63, (pairs, size), np.uint64)
    own = size * (100 - percent) // 200  # shingles that only one of the two has
    a, b = (near_duplicates.registers(x.ravel(), np.repeat(np.arange(pairs), x.shape[1]), pairs) for x in (codes[:, own:], codes[:, : size - own]))
    x, y = (near_duplicates.band_hashes(values, near_duplicates.band_width(percent))[0] for values in (a, b))
    assert (x == y).any(1).sum() >= pairs - 2
    sizes = np.full(pairs, size - own)
    assert near_duplicates.similar(a, b, sizes, sizes, percent)[0].sum() >= pairs - 2


def test_components_of_a_long_path(spark):
    ids = list(range(40))
    random.Random(1).shuffle(ids)
    df = spark.createDataFrame(list(zip(ids, ids[1:])) + [(100, 101)], "a long, b long")
    assert {(r.id, r.component) for r in components(df).collect()} == {(i, 0) for i in ids} | {(100, 100), (101, 100)}


def test_common_lines_go_everywhere(spark):
    rows = [(i, f"Own {i}\n  SHARED line \n\n{'rare' if i < 3 else i}\nown {i}") for i in range(10)] + [(10, None), (11, ""), (12, "shared LINE"), (12, "shared LINE")]
    df = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, document string")
    got = sorted((r.doc_id, r.text, r.n_lines, r.n_dropped, r.document) for r in lines.drop_shared_lines(df).collect())
    want = [(i, t.replace("  SHARED line \n", ""), 5, 1, "s") for i, t in rows[:10]]
    assert got == sorted(want + [(10, "", 1, 0, "s"), (11, "", 1, 0, "s"), (12, "", 1, 1, "s"), (12, "", 1, 1, "s")])


def test_item_search_matches_full_comparison(spark):
    r = random.Random(5)
    items = {k: " ".join(f"t{r.randrange(300)}" for _ in range(n)) for k, n in enumerate([3, 5, 8, 20, 40, 200])} | {6: None, 7: ""}
    docs = {i: " ".join([f"d{r.randrange(99)}" for _ in range(200)] + words(items[i % 6].upper())[i // 12 :]) for i in range(60)} | {60: None, 61: ""}

    def shingles(text, n):
        w = words((text or "").translate(LOWER))
        return {tuple(w[k : k + n]) for k in range(len(w) - n + 1)}

    want = set()
    for k, item in items.items():
        n = min(5, len(words(item)))
        own = shingles(item, n) if n else set()
        want |= {(i, k) for i, t in docs.items() if own and 100 * len(own & shingles(t, n)) >= 80 * len(own)}
    found = decontamination.find_items(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(x.doc_id, x.item_id) for x in found.collect()} == want and want


# Made-up personal data: no address, number or card here belongs to anyone.
PERSONAL = [
    "a@b.c_d@e.f x@y", "\U0001f600 +1 (377) 555-0271 é 4111 1111 1111 1111 1.2.3.4.5.6.7.8", "9" * 3000 + " a@b", "a" * 5000 + "@x.y",
    "1.2.3.256 +1..2 +12345678", "00000000000000000000255.1.1.1", None, "", "12 " * 2000 + "4111111111111111", "+" + "1 " * 900,
]


def test_certain_personal_data(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in match.split(".")), "phone": 8 <= len(digits) <= 15,
                "card": 16 <= len(digits) <= 19 and sum(v - 9 if v > 9 else v for v in twice) % 10 == 0}[kind]

    df = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for row in pii.find_personal_data(df).collect():
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, PERSONAL[row.doc_id] or "") if holds(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.certain] == want


def test_copies_of_a_candidate_do_not_fill_the_sample(spark, monkeypatch):
    monkeypatch.setattr(pii, "SAMPLE", 300)
    # Made-up addresses and numbers.
    rows = [("email", f"user{i}@site.example", i < 200) for i in range(220)] + [("phone", f"{100 + i} 555 0100", False) for i in range(180)]
    df = spark.createDataFrame(rows, "kind string, text string, certain boolean").withColumns({"before": F.lit(" "), "after": F.lit(" ")})
    least = df.where("certain").orderBy(F.xxhash64("text", "before", "after")).limit(1)
    copies = least.crossJoin(spark.range(3000)).drop("id")
    got = {x.text for x in pii.choose_candidates(df.unionByName(copies)).collect()}
    assert got == {f"user{i}@site.example" for i in range(200, 220)}


def test_encoding_equals_the_library():
    import pyarrow as pa
    from tokenizers import Tokenizer

    odd = [None, "", " a  b\n\n", "x<|startoftext|>y z", "İ ß ﬁ é ́a\tb\x0bc d", "'s don't, IT'S.", "ΑΣ ΑΣ. 漢字,仮名 . , "]
    ids, offsets = WordEncoder(tokenizer_file()).encode(pa.array(odd, pa.string()))
    plain = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(odd):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1]


def test_marks_after_letters_make_no_new_words():
    import pyarrow as pa
    from tokenizers import Tokenizer

    encoder, plain = WordEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    marks = [m for m in map(chr, range(33, 127)) if not m.isalnum() and m not in "'<"]
    texts = [f"Señoß{m}{n} x " for m in marks for n in (m, "!*_")] + ["l' aß÷ é's' ñ'll. don't, 3.# øre<<< naïve' ² ÿ "]
    ids, offsets = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids + [1]
    assert [w for w in encoder.known if w.startswith("señoß")] == ["señoß"]


def test_packed_words_round_trip():
    r = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 3000):
        for high in (2, 40, 1000, 40_000, 2**31):
            ids = r.integers(0, high, n).astype(np.uint32)
            ids[r.random(n) < 0.01] = 2**32 - 1
            packed, blocks = token_files.pack_ids(ids)
            assert (token_files.unpack_ids(packed) == ids).all()
            if n > 512:  # a block can be read alone
                assert (token_files.unpack_ids(packed[blocks[1] :]) == ids[512:]).all()


def test_token_files_and_pieces(spark, documents, texts):
    path = new_folder(spark, "tokens")
    token_files.write_token_files(documents, path, tokenizer_file())
    rows = token_files.read_token_files(spark, path, with_ids=True).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and r.ids[-1] == 1 for r in rows)
    placed = packing.pack(packing.pieces(documents, tokenizer_file(), 100, with_ids=True), 100, 8).collect()
    joined = collections.defaultdict(list)
    for p in sorted(placed, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(joined[p.doc_id]) and p.length == len(p.ids)
        joined[p.doc_id] += p.ids
    assert dict(joined) == {r.doc_id: r.ids for r in rows}
    rooms = collections.defaultdict(list)
    for p in placed:
        rooms[p.sequence_id].append((p.offset, p.length))
    for inside in rooms.values():
        inside.sort()
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))] and sum(n for _, n in inside) <= 100


def test_archives_read_back(spark):
    large = "<p>é</p>" * 200
    rows = [(1, "http://a.example/x y", large), (9, None, large), (-3, "u", large), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", "\r\n\r\n" * 400)]
    path = new_folder(spark, "archives")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.read_warc(spark, path, with_payload=True).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = html == large and page != 9
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert got[page].payload == (None if revisit else data)


def test_damaged_archive_is_refused():
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = member.compress(warc.record(1, "u", b"text", None, warc._digest(b"text"), 4, "2024-01-01T00:00:00Z").replace(b"text", b"tent")) + member.flush()
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(data))


def test_rule_figures(texts):
    import pyarrow as pa

    odd = [*texts.values(), "a b # $\n\na b # $\n a b # $\nA", "é|<>\n \n \né|<>", " ".join("abcdefgh" * 3)]
    got = quality.measure(quality.Words(pa.array(odd, pa.string())))
    for i, text in enumerate(odd):
        w = words(text)
        seen = collections.Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {p for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for p in range(k, k + 8)}
        filled = [x for x in (text or "").split("\n") if words(x)]
        want = (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(filled) - len(set(filled)), len(again))
        assert tuple(int(got[m][i]) for m in quality.METRICS) == want, text


def test_perplexity_matches_counted_pairs(documents, texts):
    threes = {x for t in texts.values() for w in [words(t)] for x in zip([None, None, *w], [None, *w], w)}
    times = collections.Counter((b, c) for _, b, c in threes)

    def discount(counts):
        n = collections.Counter(counts)
        return quality.discounts({f"n{k}": n[k] for k in (1, 2, 3, 4)})

    follows = collections.Counter(b for _, b in times)
    d = discount(follows.values())
    rest = sum(d[min(n, 3)] for n in follows.values()) / len(follows)
    alone = {b: (n - d[min(n, 3)] + rest) / len(times) for b, n in follows.items()}
    assert sum(alone.values()) == pytest.approx(1)
    d, total, held_back = discount(times.values()), collections.Counter(), collections.Counter()
    for (a, _), n in times.items():
        total[a] += n
        held_back[a] += d[min(n, 3)]
    chance = lambda a, b: (max(times[a, b] - d[min(times[a, b], 3)], 0) + held_back[a] * alone[b]) / total[a]
    assert all(sum(chance(a, b) for b in follows) == pytest.approx(1) for a in list(total)[:20])
    got = {r.doc_id: r.bits for r in quality.score(documents).collect()}
    assert got == pytest.approx({i: -np.log2([chance(*p) for p in zip([None, *words(t)], words(t))]).mean() if words(t) else 0 for i, t in texts.items()})


def test_pairs_are_exchanged_a_part_at_a_time():
    import pyarrow as pa

    text = " ".join(f"w{random.Random(1).randrange(9)}{k % 700}" for k in range(4000))
    table, sink = pa.table({"doc_id": [1], "text": [text]}), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    parts = [quality.list_runs(quality.Block(sink.getvalue().to_pybytes(), []), 6, part) for part in range(quality.PARTS)]
    size = [sum(len(k) // 8 for k in part["keys"].to_pylist()) for part in parts]
    assert sum(size) == len(set(zip([None, None, *words(text)], [None, *words(text)], words(text))))
    assert max(size) < 0.35 * sum(size)
    buckets = [set(part["bucket"].to_pylist()) for part in parts]
    assert sum(map(len, buckets)) == len(set.union(*buckets))  # no range is in two parts


def test_word_order_counts_and_copies_do_not(spark):
    r = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)]
    after = {w: r.sample(vocabulary, 4) for w in vocabulary}  # made-up language: four words may follow each

    def prose():
        text = [r.choice(vocabulary)]
        while len(text) < 300:
            text.append(r.choice(after[text[-1]]))
        return text

    texts = [prose() for _ in range(80)]
    mixed = r.sample(texts[0], 300)
    rows = [(i, " ".join(t)) for i, t in enumerate([*texts, mixed, *[texts[1]] * 200])]
    bits = {x.doc_id: x.bits for x in quality.score(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()}
    usual = [bits[i] for i in range(80)]
    assert bits[80] > max(usual) + 1
    assert all(bits[i] == bits[1] for i in range(81, 281)) and min(usual) - 0.1 < bits[1] < max(usual) + 0.1


def test_noise_is_rejected_and_prose_kept(spark):
    r = random.Random(4)
    prose = [" ".join(r.choice(["the", "sea", "water", "sample", "was", "taken", "from", "depth", "near", "shore"]) for _ in range(900)) for _ in range(60)]
    noise = "".join(chr(r.randrange(33, 127)) + " " * (k % 6 == 0) for k in range(6000))
    rows = [(i, i, "en", t) for i, t in enumerate([*prose, noise, None, "too short"])]
    got = {x.row: (x.base_failed, x.kept) for x in quality.judge_quality(spark.createDataFrame(rows, "row long, doc_id long, lang string, text string")).collect()}
    assert all(got[i] == (False, True) for i in range(60))
    assert got[60] == (False, False) and got[61] == got[62] == (True, False)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert recompression.drop_repeated_passages(docs).isEmpty()
    assert suffixes.drop_repeated_strings(docs).isEmpty()
    assert near_duplicates.near_duplicates(docs).isEmpty()
    assert lines.drop_shared_lines(docs).isEmpty()
    assert pii.find_personal_data(docs).isEmpty()
    assert quality.judge_quality(docs).isEmpty()
    assert packing.pack(packing.pieces(docs, tokenizer_file())).isEmpty()
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_items(docs, items).isEmpty()
    for write, read, table in ((lambda d, p: token_files.write_token_files(d, p, tokenizer_file()), token_files.read_token_files, docs),
                               (warc.write_warc, warc.read_warc, docs.select(F.col("doc_id").alias("page_id"), F.lit("").alias("url"), F.col("text").alias("html")))):
        path = new_folder(spark, "empty")
        write(table, path)
        assert read(spark, path).isEmpty()


def test_pipeline_on_odd_rows(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns and 0.8 * before < docs.count() <= before
        before = docs.count()
    out = corpus_pipeline.packed(spark, docs, odd_dir)
    assert out.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
