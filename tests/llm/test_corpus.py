"""The corpus operators against brute force, exact round trips and held-out labels. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketbars.llm import (
    common, components, decontamination, exact_dedup, licenses, line_dedup, packing, passages, quality, simhash, token_files, tokens, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"
WORDS = ["river", "stone", "Été", "light", "of", "the", "and", "maple", "seven", "ñandú", "glass", "north", "quiet", "paper"]


def _sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts with exact and near copies, shared passages, odd texts and a repeated row."""
    rng = random.Random(3)
    shared = _sentence(rng, 60)
    texts = ["\n".join(_sentence(rng, rng.randint(3, 20)) for _ in range(rng.randint(1, 8))) for _ in range(40)]
    texts += [texts[0].upper().replace("É", "é"), texts[1], texts[1], texts[2].replace("river", "brook", 1)]
    texts += [f"{_sentence(rng, 5)}\n{shared}\n{_sentence(rng, 5)}" for _ in range(4)]
    texts += [None, "", " \n\t ", "a", "word " * 30_000, "x" * 120_000, "Released under the MIT License. CC BY-NC. the mit license"]
    out = [(i, t, None, "src", None, "clash") for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[3], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _definition(name):
    return tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    plain = Tokenizer.from_str(_definition(name))
    encode = tokens.TextEncoder(_definition(name)).encode
    rng = random.Random(1)
    parts = ["a", "Bc", " ", "  ", "\n", "\n\n", "\t", "\xa0", ".", "'s", "é", "é", "İ", "3", "<|endoftext|>", "日", "\x85"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_ranks_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    for n in range(len(ranks) + 1):
        assert (token_files.decode_ranks(*token_files.encode_ranks(ranks[:n]), n) == ranks[:n]).all()


def test_token_files_hold_every_text(spark, docs, rows, tmp_path):
    plain = Tokenizer.from_str(_definition("word_bpe_49k.json"))
    token_files.write_token_files(docs, str(tmp_path / "set"), _definition("word_bpe_49k.json"), end_id=2)
    got = sorted(token_files.checked_tokens(spark, str(tmp_path / "set")).collect(), key=lambda r: r.start)
    want = [(i, np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
            for i, t, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0])]
    at = 0
    for r, (doc_id, ids) in zip(got, want, strict=True):
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, at, len(ids) // 4, zlib.crc32(ids))
        at += r.n_tokens


def test_packing_is_gapless_and_tight(docs, empty):
    definition = _definition("byte_bpe_50k.json")
    pieces = packing.pack(packing.text_pieces(docs, definition, 0, capacity=256), capacity=256).toPandas()
    assert pieces["length"].between(1, 256).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"]
    assert (before == ordered["offset"]).all()
    used = pieces.groupby("sequence_id")["length"].sum()
    assert used.max() <= 256 and len(used) <= np.ceil(pieces["length"].sum() / 256) + 1
    assert packing.pack(packing.text_pieces(empty, definition, 0)).count() == 0


def test_exact_duplicates_match_sql(docs, empty):
    documents = docs.select("doc_id", "text").toPandas()  # DuckDB reads it by name
    want = duckdb.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    key = lambda r: tuple(map(str, r))
    got = [(*r[:3], r[3] if r[0] is not None else None, r[4]) for r in map(tuple, exact_dedup.exact_duplicates(docs).collect())]
    assert sorted(got, key=key) == sorted(((i if i == i else None, int(k), *rest) for i, k, *rest in want), key=key)
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r[4] for r in want})
    assert exact_dedup.exact_duplicates(empty).count() == exact_dedup.distinct_documents(empty).count() == 0
    assert len(documents)


def test_license_phrases_are_counted_at_their_places(docs, rows, empty):
    texts = {i: t or "" for i, t, *_ in rows}
    for r in licenses.license_scan(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts.get(r.doc_id, texts[3])))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i: i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    assert licenses.license_scan(empty).count() == 0


def test_license_notices_equal_every_stretch_of_words(spark):
    rng = random.Random(6)
    words = {n: licenses.template_words(n) for n in licenses.NOTICES}
    labels = {n: label for n, label in licenses.NOTICES.items()}
    alike = {n: [m for m in words if m != n and len({*words[n]} & {*words[m]}) >= licenses.ALIKE * max(len({*words[n]}), len({*words[m]}))]
             for n in words}
    filler = lambda n: " ".join(rng.choice([*WORDS, "license", "general", "public"]) for _ in range(n))
    texts = [f"{filler(rng.randint(0, 300))} {n} {filler(rng.randint(0, 90))}" for n in words]
    texts += [re.sub(r"\w+", lambda m: m[0] if rng.random() > share else "changed", n) for n in words for share in (0.04, 0.2)]
    # Made up: a licence that no notice is about, a notice of one beside words of another, and two in one sentence.
    texts += ["Licensed under the Eclipse Public License. In general,", "Licensed under the Mozilla Public License. In general, GNU",
              "licensed under the Mozilla Public License or licensed under the GNU General Public License", None]

    def want(text):
        found, own = set(), licenses.template_words(text or "")
        for n, notice in words.items():
            width = max(len(words[m]) for m in [n, *alike[n]])
            size = len({*notice})
            for i in range(len(own)):
                held = {*own[i: i + width]}
                fit = len(held & {*notice})
                rivals = [(len(held & {*words[m]}), -len({*words[m]})) for m in alike[n]]
                if fit >= licenses.CONTAINMENT * size and all(r <= (fit, -size) for r in rivals):
                    found.add(labels[n])
        base = {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in f" {' '.join(own)} "}
        return ",".join(sorted(found | base))

    rows = [(i, t, None, None, None, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r.labels for r in licenses.license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: want(t) for i, t in enumerate(texts)}
    assert [got[i] for i in range(len(words))] == list(labels.values())
    assert [got[len(texts) - k] for k in (4, 3, 2, 1)] == ["", "mpl", "gpl,mpl", ""]


def test_near_duplicates_equal_all_pairs(docs, empty):
    got = [r for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None]
    root = {r.doc_id: r.doc_id for r in got}
    for _ in range(5):  # longer chains than these rows can form
        for a in got:
            for b in got:
                if (int(a.fingerprint, 16) ^ int(b.fingerprint, 16)).bit_count() <= simhash.RADIUS:
                    root[a.doc_id] = root[b.doc_id] = min(root[a.doc_id], root[b.doc_id])
    assert {r.doc_id: r.component_id for r in got} == root
    assert simhash.near_duplicates(empty).count() == 0


def test_close_pairs_equal_bit_counts():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 2**63, 5, dtype=np.uint64)[rng.integers(0, 5, 150)]
    prints ^= np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64) ^ np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64)
    group = np.repeat([0, 1, 2], [100, 49, 1])
    want = {(i, j) for i in range(150) for j in range(i + 1, 150) if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= 3}
    assert set(zip(*(x.tolist() for x in simhash.close_pairs(prints, group)))) == want


def test_passages_of_earlier_documents_go(docs, rows, empty):
    first, want = {}, {}
    ordered = sorted(((-1 if i is None else i, (t or "").encode()) for i, t, *_ in rows))
    for i, data in ordered:
        strings = [data[k: k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, s in enumerate(strings):
            if first.get(s, i) < i:
                gone[k: k + 50] = b"\1" * 50
        for s in strings:
            first.setdefault(s, i)
        want[i] = sum(gone), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
    for r in passages.remove_repeats(docs).collect():
        assert (r.n_removed, r.kept_sha256) == want[-1 if r.doc_id is None else r.doc_id]
    assert passages.remove_repeats(empty).count() == 0


def test_repeated_lines_go(spark, empty):
    long = " ".join(["word"] * 50)
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\ny", "a\nb", f"q\n{long}", f"{long}\nr", None]
    rows = [(i, t, None, None, None, None) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_removed, r.text) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: (0, texts[0]), 1: (3, "x\n\ny"), 2: (0, "a\nb"), 3: (0, texts[3]), 4: (1, "r"), 5: (0, "")}
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_repeated_runs_of_any_number_of_lines_go(spark):
    half = " ".join(["half"] * 30)
    texts = [f"{half}\n{half} more\nend", f"new\n{half}\n{half} more\nother", "two whole\nlines here", "two whole\nlines here",
             "first of all\nown text", "before\nfirst of all\nafter", "yes\nno way", "yes\nso\nno way", "版权所有\n甲", "乙\n版权所有"]
    rows = [(i, t, None, None, None, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == dict(enumerate(texts)) | {0: f"{half}\n{half} more\nend", 1: "new\nother", 3: "", 5: "before\nafter", 9: "乙"}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [[rng.choice(["a", "b", "c d", "e", "f g h"]) for _ in range(rng.randint(0, 9))] for _ in range(60)]
    want = {}
    for i, lines in enumerate(texts):
        gone = set()
        for end in range(1, len(lines) + 1):
            for start in range(end):
                run = tuple(lines[start:end])
                places = [(k, s) for k in range(i + 1) for s in range(len(texts[k]) - len(run) + 1) if (k, s) < (i, start)]
                if len(" ".join(run).split()) >= 3 and any(tuple(texts[k][s: s + len(run)]) == run for k, s in places):
                    gone |= set(range(start, end))
        want[i] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    rows = [(i, "\n".join(lines), None, None, None, None) for i, lines in enumerate(texts)]
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_short_repeats_of_code_stay(spark):
    body = [f"    total{i} = total{i} + values[{i}];" for i in range(8)]
    texts = ["if (a) {\n  b();\n} else {\n  c();\n}", "if (x) {\n  y();\n} else {\n  z();\n}", "import numpy as np\nfor x in y:\n  go(x)",
             "import numpy as np\nfor x in y:\n  stop(x)", "\n".join(["f() {", *body, "}"]), "\n".join(["g() {", *body, "} // g"])]
    rows = [(i, t, None, None, None, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == dict(enumerate(texts)) | {5: "g() {\n} // g"}


def test_places_that_share_a_run_share_a_selected_line():
    rng = np.random.default_rng(4)
    lines = rng.integers(0, 6, 300).astype(np.uint64)
    start = np.arange(290)
    end = start + rng.integers(1, 10, 290)
    want = [max(range(s, e), key=lambda i: (-int(lines[i]), i)) for s, e in zip(start, end)]
    assert line_dedup._selected(lines, start, end).tolist() == want


def test_edited_benchmark_items_are_found(spark, empty):
    rng = random.Random(5)
    names = [f"term{i}" for i in range(3000)]
    item = rng.sample(names, 30)
    edited = [*item[:8], "changed", *item[9:20], *item[21:]]
    texts = [" ".join(rng.sample(names, 200)) for _ in range(3)]
    texts += [f"{texts[0]} {' '.join(item).upper()}!", f"{' '.join(edited)} {texts[1]}", " ".join(item[:6]), None, ""]
    rows = [(i, t, None, None, None, None) for i, t in enumerate(texts)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    made = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated(made, benchmark).collect()}
    assert set(got) == {(3, 7), (4, 7)} and got[3, 7] == 1 and 0.8 < got[4, 7] < 1
    assert sorted(r.doc_id for r in decontamination.clean_documents(made, benchmark).collect()) == [0, 1, 2, 5, 6, 7]
    assert decontamination.contaminated(empty, benchmark).count() == decontamination.contaminated(made, benchmark.limit(0)).count() == 0


def test_edited_item_is_found_when_most_of_its_seeds_are_gone(spark):
    item = [f"term{i}" for i in range(20)]
    edited = [*item[:5], "changed", *item[6:12], "changed", *item[13:]]
    far = f"{' '.join(item[:5])} {'filler ' * 100}"  # a seed alone, far from the copy
    rows = [(i, t, None, None, None, None) for i, t in enumerate([" ".join(edited)] * 3 + [far + " ".join(edited), far])]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.score, r.first_word) for r in decontamination.contaminated(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert got == {0: (0.85, 0), 1: (0.85, 0), 2: (0.85, 0), 3: (0.85, 105)}


def test_clean_documents_stay_beside_a_contaminated_one_with_their_id(spark):
    item = " ".join(f"term{i}" for i in range(20))
    rows = [(i, t, None, None, None, None) for i in (None, 4) for t in (item, "a clean text", None)]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = decontamination.clean_documents(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.text) for r in got} == {(None, "a clean text"), (None, None), (4, "a clean text"), (4, None)}


def test_classifiers_on_held_out_labels(small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    rows = duckdb.sql(f"SELECT doc_id, text, quality, toxic FROM '{folder}/documents.parquet' JOIN '{folder}/labels.parquet' USING (doc_id)"
                      " ORDER BY doc_id").fetchall()
    known = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5]
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    good = quality.QualityModel([r[1] for r in known], np.array([r[2] for r in known])).scores([r[1] for r in held])
    toxic = toxicity.fit([r[1] for r in known], np.array([r[3] for r in known])).scores([r[1] for r in held])
    assert np.mean((good >= quality.GOOD) == [r[2] for r in held]) > 0.97
    assert np.mean((toxic >= 0.5) == [r[3] for r in held]) > 0.97


def test_scores_without_labels(docs, spark):
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, label int")
    assert {r.score for r in quality.quality_scores(docs, labels).collect()} == {0.5}
    assert {round(r.score, 6) for r in toxicity.toxicity_scores(docs, labels).collect()} == {0.0}


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()


def test_toxicity_of_a_batch_of_very_short_texts():
    model = toxicity.fit(["a bad awful thing"] * 5 + ["a fine day outside"] * 5, np.array([1] * 5 + [0] * 5))
    for texts in ([""], [None], ["ab"], ["a", None, ""]):
        assert len(model.scores(texts)) == len(texts) and np.isfinite(model.scores(texts)).all()


def test_documents_coded_together_equal_each_alone():
    rng = np.random.default_rng(3)
    ranks = [(2 ** rng.uniform(0, 32, n)).astype("<u4") for n in (1, 4, 7, 0, 2, 3, 1000, 5)]
    control, data = token_files._encoded_ranks(ranks)
    assert list(zip(control, data)) == [token_files.encode_ranks(r) for r in ranks]
    assert (token_files._decoded_ranks(control, data, [len(r) for r in ranks]) == np.concatenate(ranks)).all()


def test_a_word_is_merged_once_for_all_its_cases_and_endings():
    encoder = tokens.TextEncoder(_definition("word_bpe_49k.json"))
    merged, merge = [], encoder.letters.encode
    encoder.letters.encode = lambda letters: merged.append(letters) or merge(letters)
    text = "Sparrow sparrow, SPARROW. sparrow!? sparrow12"
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == np.array(ids, "<u4").tobytes() and merged == ["sparrow"]


@pytest.mark.parametrize("special", [None, "ab", "x y"])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_equal_the_tokenizer(name, special, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 50)
    plain = Tokenizer.from_str(_definition(name))
    if special:
        plain.add_special_tokens([special])
    encoder = tokens.TextEncoder(plain.to_str())
    rng = random.Random(2)
    # Made-up pieces: cases, accents and marks that combine, signs, all kinds of white space, special tokens.
    parts = ["ab", "Bc", "x", "y", " ", "  ", "\n", "\t", "\xa0", ".", "!?", "'s", "É", "e\u0301", "J", "\u030c", "İ", "ß", "×", "3", "日", "\x00",
             "<|endoftext|>", "<|EndOfText|>"]
    for n in (0, 1, 700, 700):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) if rng.random() < 0.9 else None for _ in range(n)]
        ids, bounds = encoder.encode_all(pa.array(texts, pa.string()))
        assert len(bounds) == n + 1 and bounds[-1] == len(ids)
        for text, a, b in zip(texts, bounds, bounds[1:]):
            assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_packing_remembers_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 100)
    encoder = tokens.TextEncoder(_definition("byte_bpe_50k.json"))
    merged, merge = [], encoder.known.encode
    encoder.known.encode = lambda piece: merged.append(piece) or merge(piece)
    for i in range(30):  # made-up words, 40 of them new in each text
        encoder.encode_all(pa.array([" ".join(["the river", *(f"{a}{b}q" for a in "abcdefgh" for b in "vwxyz")]) + f" {i}"]))
        encoder.encode_all(pa.array([" ".join("x" + chr(97 + i % 26) + a + b for a in "abcdefgh" for b in "vwxyz")]))
        assert len(encoder.known.pieces) < 200 and not encoder.after_space and not encoder.bare
    assert merged.count(" river") == 1  # met again and again, so never forgotten


def test_unused_memory_is_given_back_after_each_batch(monkeypatch):
    steps = []
    pool = SimpleNamespace(release_unused=lambda: steps.append("release"))
    monkeypatch.setattr(common.pa, "default_memory_pool", lambda: pool)
    for batch in common.lean(iter)(iter("ab")):
        steps.append(batch)
    assert steps == ["a", "release", "b", "release", "release"]


def test_texts_encoded_together_merge_each_word_once():
    encoder = tokens.TextEncoder(_definition("word_bpe_49k.json"))
    merged, merge = [], encoder.known.encode
    encoder.known.encode = lambda piece: merged.append(piece) or merge(piece)
    for _ in range(2):
        encoder.encode_all(pa.array(["Sparrow élan sparrow,", "SPARROW.\nÉLAN, sparrow"]))
    assert sorted(merged) == ["", ",", ".", "sparrow", "élan"]


def test_text_parts_hold_every_row_in_order(monkeypatch):
    monkeypatch.setattr(token_files, "_TEXT_BYTES", 10)
    texts = ["a" * 4, None, "b" * 25, "", "c" * 9, "d", "e" * 30]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    parts = list(token_files._text_parts(batch))
    assert len(parts) > 2 and pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert not list(token_files._text_parts(batch.slice(0, 0)))


def test_tasks_load_no_pandas():
    """Each worker would hold 45 MB more."""
    code = ("import sys; from marketbars.llm import packing, passages, quality, simhash, token_files; "
            "sys.exit('pandas' in sys.modules)")
    assert subprocess.run([sys.executable, "-c", code]).returncode == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_strings_of_special_tokens_give_these_tokens(name):
    plain, encode = Tokenizer.from_str(_definition(name)), tokens.TextEncoder(_definition(name)).encode
    for text in ("one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|>\n b c"):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert plain.token_to_id("<|endoftext|>") in ids and encode(text) == np.array(ids, "<u4").tobytes()


def test_components_of_a_hub_and_a_chain(spark):
    pairs = [(0, i) for i in range(1, 60)] + [(i, i + 1) for i in range(100, 130)] + [(59, 200), (5, 5)]
    want = {i: 0 for i in [*range(1, 60), 200]} | {i: 100 for i in range(101, 131)}
    got = components.components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == want


def test_passages_around_a_common_gram_go(docs, monkeypatch):
    digest = lambda: {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in passages.remove_repeats(docs).collect()}
    want = digest()
    monkeypatch.setattr(passages, "COMMON", 0)  # every gram in the sample counts as common
    monkeypatch.setattr(passages, "SAMPLED", 1)
    assert digest() == want


def test_only_strings_at_the_ends_of_passages_are_compared_one_by_one():
    rng, none = random.Random(5), passages._CommonGrams(1, [])
    text, other = (rng.randbytes(5000) for _ in range(2))
    texts = [text, text, other[:2000] + text[1000:2000] + other[2000:]]
    dealt = [b for i, t in enumerate(texts) for b in passages._deal(map(passages._runs, passages._slices([(i, 0, t)])), 1, none)]
    found = passages._settle(pa.Table.from_batches(dealt), none).to_pylist()
    assert sum(r["span"] + 1 for r in found if r["whole"] and r["doc"] == 1) == 4951
    compared = {(r["doc"], r["start"] + k) for r in found if not r["whole"] for k in range(r["span"] + 1)}
    assert {doc for doc, _ in compared} <= {0, 2} and len(compared) < 150


def test_items_are_found_in_blocks_of_any_size(spark, monkeypatch):
    items = [(i, " ".join(f"term{i}x{k}" for k in range(12))) for i in range(3)] + [(3, None), (None, "a null id of five words")]
    rows = [(i, f"before {text} after", None, None, None, None) for i, text in items[:3]] + [(9, "A null id, of five words!", *[None] * 4)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1, 250, decontamination.BLOCK_TEXT):
        monkeypatch.setattr(decontamination, "BLOCK_TEXT", size)
        got = decontamination.contaminated(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
        assert {(r.doc_id, r.item_id, r.score) for r in got} == {(0, 0, 1), (1, 1, 1), (2, 2, 1), (9, None, 1)} and len(got) == 4
