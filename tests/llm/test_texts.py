"""Encoding, packing and scanning operators: round trips, plain re-implementations and planted cases."""

from __future__ import annotations

import os
import random
import re
import string
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from roomledger.llm import byte_bpe, piece_cache, quality_rules, secret_scan, sequence_packing, token_files, toxicity
from roomledger.llm.tokenizer_ids import piece_cache as tokenizer_cache
from roomledger.llm.tokenizer_ids import tokenizer_text, word_encoder
from roomledger.workspace import new_run_dir


def _tokenizer(name):
    tokenizer = Tokenizer.from_str(tokenizer_text(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_byte_bpe_equals_the_library_and_decodes(docs, corpus, no_docs):
    ranks = byte_bpe.read_ranks("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in coded}
    assert got == {d: (library.encode_ordinary(t or ""), (t or "").encode()) for d, t, *_ in corpus}
    assert byte_bpe.encode_documents(no_docs, ranks).count() == 0


def test_byte_bpe_decodes_in_the_same_pass(docs, corpus):
    coded = byte_bpe.encode_documents(docs, byte_bpe.read_ranks("byte_bpe_multi_50k.tiktoken"), with_decoded=True).collect()
    assert {r.doc_id: bytes(r.decoded) for r in coded} == {d: (t or "").encode() for d, t, *_ in corpus}


def test_packing_places_every_token_once(docs, corpus):
    packed = sequence_packing.pack_documents(docs, tokenizer_text("byte_bpe_50k.json"), 2, with_ids=True)
    rows = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    tokenizer = _tokenizer("byte_bpe_50k.json")
    for doc, text, *_ in corpus:
        own = [r for r in rows if r.doc_id == doc]
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 1024 for r in own[1:]) and all(zlib.crc32(r.ids) == r.ids_crc32 for r in own)
    whole = {r.sequence_id: bytes(r.ids) for r in sequence_packing.sequences(packed).collect()}
    assert all(len(ids) <= 4096 for ids in whole.values())
    assert all(whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids for r in rows)
    assert sum(map(len, whole.values())) == 4 * sum(r.length for r in rows)


@pytest.mark.parametrize("seed", range(3))
def test_bin_plans_use_all_documents_and_few_bins(seed):
    counts = np.zeros(101, dtype=np.int64)
    np.add.at(counts, np.random.default_rng(seed).integers(1, 101, 3000), 1)
    plan = sequence_packing.plan_bins(counts, 100)
    places = set()
    for length in range(1, 101):
        own = plan[plan[:, 0] == length]
        own = own[np.argsort(own[:, 1])]
        ends = np.append(own[1:, 1], counts[length])
        for (_, first, at, offset), end in zip(own, ends, strict=True):
            places |= {(at + k, offset + x) for k in range(end - first) for x in range(length)}
    total = int((counts * np.arange(101)).sum())
    assert len(places) == total and max(x for _, x in places) < 100
    gaps = []  # best-fit decreasing, one document at a time
    for length in np.repeat(np.arange(101), counts)[::-1]:
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 100) - length)
    assert len({b for b, _ in places}) <= 1.002 * len(gaps)


def test_token_files_round_trip_and_single_document(spark, docs, corpus, no_docs):
    path = new_run_dir(spark, "token-test")
    token_files.write_token_files(docs, path, tokenizer_text("word_bpe_49k.json"), 1, keeps_space=False)
    tokenizer, start, expected = _tokenizer("word_bpe_49k.json"), 0, []
    for doc, text, *_ in corpus:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((doc, start, len(ids), ids))
        start += len(ids)
    read = lambda *ids: sorted((r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, path, *ids).collect())
    assert read() == expected and read(9, 9) == [expected[9]]
    empty = new_run_dir(spark, "token-test")
    token_files.write_token_files(no_docs, empty, tokenizer_text("word_bpe_49k.json"), 1, keeps_space=False)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_dotted_capital_i_before_a_mark(spark):
    texts = ["GELDİ, GİTTİ.", "İ. İ, x", "geldi, gitti."]
    path = new_run_dir(spark, "token-test")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_token_files(rows, path, tokenizer_text("word_bpe_49k.json"), 1, keeps_space=False)
    tokenizer = _tokenizer("word_bpe_49k.json")
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, path).collect()}
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_frequent_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(piece_cache, "CACHED_CHUNKS", 50)
    seen = []
    encode_many = lambda chunks: seen.extend(chunks) or [chunk.encode() for chunk in chunks]
    cache = piece_cache.PieceCache(str.encode, True, encode_many)
    for i in range(20):
        text = f"start often, {' '.join(f'rare{i}x{k}' for k in range(20))} often"
        assert cache.encode(text) == text.encode()
    assert seen.count(" often") == 1 and len(seen) == 401


@pytest.mark.parametrize(("name", "keeps_space"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_encoded_together_have_their_own_ids(name, keeps_space):
    texts = ["a 1,000 b, c ,d , e,, f. g", "x\ny,\nz\u00a0w \u2003v\x85u \x1ct", ",", "it's, <|endoftext|> , end", "", "I\u0307, \u0301a \u0301 e\u0301, \u0130, n"]
    got = tokenizer_cache(tokenizer_text(name), keeps_space).encode_all(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [_tokenizer(name).encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize(("name", "keeps_space"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_plain_words_are_encoded_by_merges_alone(name, keeps_space):
    tokenizer = _tokenizer(name)
    words = ["word", "Größe,", "naïveté.", "слово", "漢字", "a", "x" * 300, *(["\nline", "\nÉtat."] if keeps_space else [])]
    others = ["", ".", "it's", "1,000", "a..", "\n", "a\u00a0b", "e\u0301", "<|endoftext|>", "a\0b", "a\1"]
    got = word_encoder(tokenizer, keeps_space)(words + others)
    texts = [word if word[0] == "\n" or not keeps_space else " " + word for word in words]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got[: len(words)]] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert got[len(words) :] == [None] * len(others)


def test_secrets_are_found_masked_and_scanned_once(spark):
    rows = [(1, 'é password = "abcdefgh1234" x'), (2, "token=short AKIA" + "A" * 16), (3, "0123456789abcdef" * 2), (4, None), (5, 'é password = "abcdefgh1234" x'), (6, "password=token:abcdefghijklmnop")]
    versions, ledger = spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "ledger-test")
    found = secret_scan.scan_versions(versions, ledger)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert got == {1: [(2, "assign", 26)], 2: [(12, "access", 32)], 3: [(0, "hex", 32)], 4: [], 5: [(2, "assign", 26)], 6: []}
    masked = versions.join(found, "doc_id").select("doc_id", secret_scan.redact().alias("text")).collect()
    assert dict(masked)[1] == 'é [SECRET]" x'
    scans = spark.read.parquet(f"{ledger}/scans")
    assert scans.count() == 5
    more = versions.union(spark.createDataFrame([(7, "new text")], "doc_id long, text string"))
    assert secret_scan.scan_versions(more, ledger).count() == 7
    spark.catalog.refreshByPath(f"{ledger}/scans")
    assert spark.read.parquet(f"{ledger}/scans").count() == 6


def test_secrets_in_rows_given_twice_keep_their_places(spark):
    text = "x token = abcdefgh12345678 y"  # made up for the test
    rows = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    found = secret_scan.scan_versions(rows, new_run_dir(spark, "ledger-test")).collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [[(2, "assign", 26)]] * 2


def test_findings_of_an_older_rule_do_not_stay(spark):
    texts, ledger = spark.createDataFrame([(1, "ab12 cd")], "doc_id long, text string"), new_run_dir(spark, "ledger-test")
    spans = lambda rule: [tuple(s) for s in secret_scan.scan_versions(texts, ledger, (rule,)).first().spans]
    assert spans(secret_scan.Rule("code", "[a-z]+", "[a-z]")) == [(0, "code", 2), (5, "code", 7)]
    spark.catalog.refreshByPath(ledger)
    assert spans(secret_scan.Rule("code", "[0-9]+", "[0-9]", version=2)) == [(2, "code", 4)]


def test_private_keys_are_masked_whole_and_without_their_first_line(spark):
    # These keys are made up for the test.
    rng = random.Random(1)
    body = "\n".join("".join(rng.choices(string.ascii_letters + string.digits + "+/", k=k)) for k in [64] * 12 + [30]) + "=="
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = [
        f"a\n{head}\n{body}\n{end}\nb", f"a\n{head}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A\n\n{body}\n{end}\nb",
        f"a\n{body}\nb", f"a\n{body}\n{end}\nb", f"a\n{head}\n{body}\nb", f"a\n{head}\nb",
    ]
    versions = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan_versions(versions, new_run_dir(spark, "ledger-test"))
    masked = dict(versions.join(found, "doc_id").select("doc_id", secret_scan.redact().alias("text")).collect())
    mark = "[SECRET]"
    assert [masked[i] for i in range(6)] == [f"a\n{mark}\nb", f"a\n{mark}\nb", f"a\n{mark}\nb", f"a\n{mark}\n{end}\nb", f"a\n{mark}\n{mark}\nb", f"a\n{mark}\nb"]


def test_quality_counts_and_verdicts(docs, corpus, no_docs):
    got = {r.id: r for r in quality_rules.judge_texts(quality_rules.measure_texts(docs)).collect()}
    for doc, text, *_ in corpus:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)} if len(runs) < 1000 else set()
        assert (got[doc].n_words, got[doc].word_chars, got[doc].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert got[doc].base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
    assert got[10].n_dup_lines == 1
    assert quality_rules.judge_texts(quality_rules.measure_texts(no_docs)).count() == 0


def test_toxicity_learns_words_and_weighs_patterns(spark):
    rows = [(f"you are reading a calm text number {i} about gardens", 0) for i in range(60)] + [(f"you are a zorgling{i % 4} number {i}", 1) for i in range(12)] + [(None, 0), ("x", None)]
    grammar = toxicity.learn_grammar(spark.createDataFrame(rows, "text string, toxic int"))
    assert grammar.score("what a zorglingest zorgling3 you are") > 0.5 > grammar.score("gardens are calm")
    plain = toxicity.learn_grammar(spark.createDataFrame([], "text string, toxic int"))
    assert plain.score("you are an idiot") > plain.score("an idiot") > plain.score("not an idiot")
    assert plain.score("you are an idiot") > plain.score("he said you are an idiot")
    assert plain.score(None) == plain.score("") < 0.3 < plain.score("i will kill you, moron")


def test_single_bare_words_make_no_text_toxic(spark):
    plain = toxicity.learn_grammar(spark.createDataFrame([], "text string, toxic int"))
    # These sentences are made up for the test.
    clean = ["Please take out the trash before noon.", "A clown came to the birthday party.", "You can shoot photos from the balcony."]
    toxic = ["You are a clown.", "I will kill you.", "Ich werde dich umbringen.", "What trash. Pathetic!"]
    assert max(map(plain.score, clean)) < toxicity.THRESHOLD <= min(map(plain.score, toxic))


def test_toxicity_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.document_toxicity(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("toxic is not null")
    right = scored.where("predicted = toxic").count() / scored.count()
    found = scored.where("toxic = 1 and predicted = 1").count() / scored.where("toxic = 1").count()
    assert right > 0.97 and found > 0.9
