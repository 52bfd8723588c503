"""Text operators against plain versions of what they compute, on made-up texts with odd rows among them."""

import itertools
import math
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from barwise.llm import queries
from barwise.llm.contamination import contaminated
from barwise.llm.license_texts import NOTICES, TEXTS
from barwise.llm.licenses import find_licenses
from barwise.llm.pieces import encode_pieces
from barwise.llm.quality import fit_quality, score_quality
from barwise.llm.secrets import find_secrets, mask_spans, scan_secrets
from barwise.llm.spans import remove_repeated_spans, sentences
from barwise.llm.token_counts import WordTrie, count_tokens, piece_scores

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, score string, ids int, spans int, piece string"


def docs_of(spark, texts):
    """Documents with some columns that clash with names the operators use."""
    return spark.createDataFrame([(i, text, "x", 1, 2, "y") for i, text in enumerate(texts)], DOCS)


def prose(rng, n_sentences):
    return " ".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(4, 12))) + "." for _ in range(n_sentences))


def test_repeated_passages_stay_once(spark):
    rng = random.Random(1)
    passage, long = prose(rng, 8), " ".join(f"x{i}" for i in range(60))
    unique = [prose(rng, 10) for _ in range(4)]
    texts = [f"{unique[0]} {passage}", f"{unique[1]}\n{passage} {unique[2]}", f"{long}\n{unique[3]}", long, None, "", "One. Two.", "One. Two.", f"{passage} {passage}"]
    got = {r.doc_id: r for r in remove_repeated_spans(docs_of(spark, texts)).collect()}
    assert [got[i].text for i in (0, 2, 4, 5, 6, 7)] == [texts[i] for i in (0, 2, 4, 5, 6, 7)]
    assert got[1].text.split() == f"{unique[1]} {unique[2]}".split()
    assert got[3].text.strip() == "" and got[8].text.strip() == ""
    assert all(r.n_removed == len(texts[i] or "") - len(r.text or "") for i, r in got.items())
    rows = spark.createDataFrame([(1, passage), (1, passage), (None, f"{passage} {passage}")], "doc_id long, text string")
    assert sorted(len(r.text) for r in remove_repeated_spans(rows).collect()) == [len(passage)] * 2 + [len(passage) + 1]
    assert remove_repeated_spans(rows.limit(0)).collect() == []


def test_a_phrase_within_a_sentence_stays(spark):
    phrase = " ".join(f"p{i}" for i in range(30))
    texts = [" ".join(f"{mark}{i}" for i in range(20)) + f" {phrase} " + " ".join(f"{mark}{i}" for i in range(20, 40)) + "." for mark in "abc"]
    got = {r.doc_id: r.text for r in remove_repeated_spans(docs_of(spark, texts)).collect()}
    assert list(got.values()) == [texts[i] for i in got]
    # Three whole sentences go, but not the half of one that follows them.
    shared = "One two three four five. Six seven eight nine ten. And more of it here. Then"
    texts = [shared + " it stops.", shared + " we go on."]
    assert {r.text for r in remove_repeated_spans(docs_of(spark, texts)).collect()} == {texts[0], "Then we go on."}


def test_repeated_passages_of_short_sentences_stay_once(spark):
    # Made-up lists and shouting.
    rng = random.Random(6)
    menu, shouts = "\n".join(f"dish{i} {i}" for i in range(30)), " ".join(f"W{i}!!" for i in range(40))
    own = [prose(rng, 6) for _ in range(4)]
    texts = [f"{own[0]}\n{menu}\n{shouts}", f"{own[1]}\n{menu}\n{own[2]}", f"{shouts} {own[3]}", "A. B. C. D.", "A. B. C. D."]
    got = {r.doc_id: r.text for r in remove_repeated_spans(docs_of(spark, texts)).collect()}
    assert [got[i] for i in (0, 3, 4)] == [texts[i] for i in (0, 3, 4)]
    assert got[1].split() == f"{own[1]} {own[2]}".split() and got[2] == own[3]


def test_repeated_passages_without_stops_go_wherever_they_start(spark):
    passage = [f"p{i}" for i in range(80)]
    texts = [" ".join([f"a{i}" for i in range(3)] + passage), " ".join([f"b{i}" for i in range(8)] + passage + ["b8", "b9"]),
             " ".join([f"c{i}" for i in range(30)] + passage[:40] + ["inserted"] + passage[40:])]
    got = {r.doc_id: r.text.split() for r in remove_repeated_spans(docs_of(spark, texts)).collect()}
    assert got[0] == texts[0].split()
    assert {f"b{i}" for i in range(8)} <= set(got[1]) and {f"c{i}" for i in range(20)} <= set(got[2])
    # Next to other words, a passage may be cut differently over two pieces at either end.
    assert not set(got[1]) & set(passage[16:-16]) and len(set(got[2]) & set(passage)) <= 64


def test_sentences_are_the_whole_text():
    for text in ("", "  ", "a", " a. b\n\nc! d?  e", "w " * 100, "no\tend.\n", "x" * 5000, " \n" + "a b\u00a0c  D " * 40 + "e. f"):
        assert "".join(sentences(text)) == text


def test_pieces_equal_the_library(spark):
    texts = ["a  b", " a", "▁a▁ b ", "", None, " ", "\n", "tab\tx\x00y", "<s> </s> <unk>", "é́ ﬁ 𒀀𒀀 😀", "x" * 3000, "two   three    ", "word " * 40_000]
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in encode_pieces(docs_of(spark, texts), MODEL).collect():
        ids = model.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == model.decode(ids)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    common = [f"c{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choice(common) + ("!!" if i % 2 else "") for _ in range(rng.randrange(5, 80))), i % 2) for i in range(400)]
    docs = spark.createDataFrame([(i, text, "s") for i, text, _ in rows] + [(900, None, "s"), (901, "", "s")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, 1 - bad) for i, _, bad in rows if i < 250] + [(300, None), (None, 1), (301, 7)], "doc_id long, label int")
    got = {r.doc_id: r for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert np.mean([got[i].predicted == 1 - bad for i, _, bad in rows[250:]]) > 0.95
    assert got[900].score == got[901].score and 0 <= got[900].score <= 1
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_secrets_and_ledger(spark, out_dir):
    # All credentials here are made up.
    secret, access = "password = 'hunter2hunter2'", "AKIA" + "ABCD" * 4
    texts = [f"é {secret} and {access}", "token: token: abcdefgh", None, "", "f" * 24 + "g" + "a" * 23, f"é {secret} and {access}"]
    ledger = f"{out_dir}/ledger"
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_secrets(docs_of(spark, texts), ledger).collect()}
    assert got[0] == got[5] == [("assign", 2, 1 + len(secret)), ("access", len(secret) + 7, len(secret) + 27)]
    assert got[1] == got[2] == got[3] == [] and got[4] == [("hex", 0, 24)]
    assert spark.read.parquet(ledger).count() == 4
    more = docs_of(spark, [*texts, "new text"])
    assert scan_secrets(more, ledger).count() == 7 and spark.read.parquet(ledger).count() == 5
    scan_secrets(more, ledger, rules_version="next").count()
    assert spark.read.parquet(ledger).count() == 10
    masked = scan_secrets(docs_of(spark, texts), ledger).select("doc_id", mask_spans(F.col("text"), F.col("spans")).alias("text")).collect()
    assert {r.doc_id: r.text for r in masked}[0] == "é [secret]' and [secret]"
    assert find_secrets("token=key=abcdef1") == [{"kind": "assign", "start": 0, "end": 17}]


def test_private_keys_are_found_with_their_body():
    # This key is made up.
    begin, body, end = "-----BEGIN RSA PRIVATE KEY-----", "\nQUJD+/GHIJKLMNOPQRST\nVVVVWWWWXXXXYYYYZZ==", "\n-----END RSA PRIVATE KEY-----"
    whole, cut = find_secrets(f"a {begin}\nProc-Type: 4{body}{end} b"), find_secrets(f"a {begin}{body} b")
    assert whole == [{"kind": "private_key", "start": 2, "end": 2 + len(begin + "\nProc-Type: 4" + body + end)}]
    assert cut == [{"kind": "private_key", "start": 2, "end": 2 + len(begin + body)}]
    assert len(find_secrets((begin + " ") * 20_000)) == 20_000


def plain_licenses(text, threshold=0.8):
    """What the licence scan states, template by template and position by position."""
    def pairs_of(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return list(zip(words, words[1:]))

    pairs, runs, kept = pairs_of(text), [], []
    for license, template in [*NOTICES, *TEXTS]:
        known = pairs_of(template)
        for start in (i for i, pair in enumerate(pairs) if pair in known):
            own = set(pairs[start:start + len(known)])
            shared = len(own & set(known))
            score = 2 * shared / (len(own) + len(set(known)))
            if score >= threshold:
                runs.append((start, start + len(known), license, shared, score))
    for run in sorted(runs):
        if not kept or run[0] >= kept[-1][1]:
            kept.append(run)
        elif run[3:] > kept[-1][3:]:
            kept[-1] = run
    return {name: (sum(run[2] == name for run in kept), max(run[4] for run in kept if run[2] == name)) for name in {run[2] for run in kept}}


def test_licenses_equal_a_plain_search(spark):
    # Made-up files: whole licences with changed words, headers wrapped in comment signs, and notices beside other words.
    rng = random.Random(8)
    texts = [None, "", "word " * 100_000, "This work is licensed.", "2020 Foo. All rights reserved. Released under the MIT License. Enjoy!",
             "Released under the MIT License.\nReleased under the MIT License."]
    for license, template in [*NOTICES, *TEXTS]:
        words = [word if rng.random() > 0.03 else "changed" for word in template.split()]
        header = "\n * ".join(textwrap.wrap(template, 60))
        texts += [f"/*\n * {header}\n */\n{prose(rng, 3)}", f"{prose(rng, 2)} {' '.join(words)} {prose(rng, 2)}\n{rng.choice(TEXTS)[1]}"]
    got = {}
    for row in find_licenses(docs_of(spark, texts)).collect():
        got.setdefault(row.doc_id, {})[row.license] = (row.notices, pytest.approx(row.score))
    assert got == {i: found for i, text in enumerate(texts) if (found := plain_licenses(text or ""))}
    assert list(got[4]) == ["MIT"] and got[5]["MIT"][0] == 2
    assert all(list(got[6 + 2 * i]) == [license] for i, (license, _) in enumerate([*NOTICES, *TEXTS]))
    assert find_licenses(docs_of(spark, texts).limit(0)).collect() == find_licenses(docs_of(spark, texts), []).collect() == []


def test_trie_counts_equal_all_segmentations(spark):
    rng = random.Random(3)
    scores = {piece: -rng.random() * 9 for n in (1, 2, 3) for piece in map("".join, itertools.product("▁ab", repeat=n)) if rng.random() < 0.6}

    def best(word):
        """The highest score over all ways to cut a word, and its tokens."""
        ways = []
        for cuts in itertools.product((0, 1), repeat=len(word) - 1):
            edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
            parts = [word[a:b] for a, b in zip(edges, edges[1:])]
            if all(part in scores or len(part) == 1 for part in parts):
                ways.append((sum(scores.get(part, min(scores.values()) - 10) for part in parts), -len(parts)))
        return -max(ways)[1]

    words = ["".join(rng.choice("abz") for _ in range(rng.randrange(1, 8))) for _ in range(150)]
    trie = WordTrie(scores)
    assert [trie.count([word])[0] for word in words] == [best("▁" + word) for word in words]
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs_of(spark, [" ".join(words), None, " \n"]), scores).collect()}
    assert got == {0: sum(best("▁" + word) for word in words), 1: 0, 2: 0}


def test_scores_follow_the_texts_and_counts_equal_a_unigram_library(spark):
    rng = random.Random(9)
    common = ["the", "Market", "closes", "unbelievably", "higher,", "12.50", "über"]
    texts = [" ".join(rng.choice(common) for _ in range(50)) for _ in range(20)] + [None, "", " \n", "word " * 100_000]
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    scores = piece_scores(docs_of(spark, texts), MODEL)
    times = Counter(piece for text in texts for word in (text or "").split() for piece in model.encode(word, out_type=str))
    total = sum(times[piece] + 1 for piece in scores)
    assert scores == {piece: pytest.approx(math.log((times[piece] + 1) / total)) for piece in scores} and len(scores) > 30_000
    # Distinct scores, so that only one segmentation is the best.
    scores = {piece: score - rng.random() / 100 for piece, score in scores.items()}
    library = tokenizers.Tokenizer(tokenizers.models.Unigram([("<unk>", -100.0), *scores.items()], 0, False))
    got = {row.doc_id: row.n_tokens for row in count_tokens(docs_of(spark, texts), scores).collect()}
    assert got == {i: sum(len(library.encode("▁" + word).ids) for word in (text or "").split()) for i, text in enumerate(texts)}
    assert len(set(piece_scores(docs_of(spark, texts).limit(0), MODEL).values())) == 1


def test_contained_items(spark):
    rng = random.Random(4)
    items = [[f"i{rng.randrange(10**6)}" for _ in range(n)] for n in (5, 14, 30, 60)]
    texts, want = [None, "", "a b", " ".join(f"z{i}" for i in range(30_000))], set()
    for number, words in enumerate(items):
        for changed in range(12):
            own = list(words)
            for at in rng.sample(range(len(own)), min(changed, len(own))):
                own[at] = "changed"
            runs, held = ({tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in (words, own))
            if len(runs & held) >= 0.8 * len(runs):
                want.add((len(texts), number))
            texts.append(prose(rng, 20) + " " + " ".join(own).upper() + ", " + prose(rng, 20))
    bench = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)] + [(8, None), (9, "too short")], "item_id long, text string")
    got = contaminated(docs_of(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) >= 6
    assert contaminated(docs_of(spark, texts), bench.limit(0)).collect() == []


@pytest.mark.parametrize("query", ["repeated_spans", "url_verdicts", "quality_scores", "piece_digests", "vector_neighbours", "secret_spans",
                                   "license_notices", "token_counts", "benchmark_leaks", "near_duplicates"])
def test_queries_run_on_odd_rows(spark, data_root, query):
    assert getattr(queries, query)(spark, os.path.join(data_root, "odd")).count() > 0

