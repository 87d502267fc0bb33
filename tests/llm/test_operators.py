"""Operators against plain Python on small, made-up rows, odd ones included.

Texts, credentials and chat turns here are invented for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from apiary.llm import chat, mixing, packing, quality_classifier, quality_rules, queries, secrets, simhash, toxicity, url_filter, vector_search
from apiary.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def documents(spark, texts):
    """Rows with a column ``score``, a name that operators add themselves."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1] if rows else [], DOCS)


def words(n, seed=0, of=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


ODD = [None, "", " \n\t ", "one", "á b c " * 30, words(30_000), "same line here\nsame line here\nother " + words(20), words(50, 1), words(50, 1)]


def test_quality_measures(spark):
    found = quality_rules.judge_quality(documents(spark, ODD), spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert len(found) == len(ODD) + 1
    for row in found:
        text = ODD[row.doc_id] or ""
        own = WORD.findall(text)
        seen = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        covered = {j for i in range(len(own) - 4) if seen[tuple(own[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))
        assert row.kept != (len(own) < 10 or 100 * len(covered) > 20 * len(own))


def test_quality_cutoffs_limit_false_rejections(spark):
    clean, junk = [words(40, i) for i in range(3000)], [words(40, i).replace(" w", "*** w") for i in range(300)]
    docs = documents(spark, clean + junk).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, int(i < 3000)) for i in range(3300)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_quality(docs, labels).where("kept").collect()}
    assert kept == set(range(3000))


def test_binomial_tail():
    assert quality_rules.binomial_tail(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality_rules.binomial_tail(10, 10, 0.3) == pytest.approx(1)


def plain_fingerprint(text):
    own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    texts = ODD + [words(200, s) + (f" x{i}" if i else "") for s in range(20) for i in range(4)] + ["Das IST ein Text", "das ist ein text"]
    prints = [plain_fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.without_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    """Chains of close fingerprints that fill one cell many times over."""
    monkeypatch.setattr(simhash, "CELL_ROWS", 4)
    rng, prints = random.Random(1), set()
    for _ in range(5):
        at = rng.getrandbits(63)
        for _ in range(40):
            prints.add(at)
            at ^= 1 << rng.randrange(12) | 1 << rng.randrange(12)
    cell = np.zeros(len(prints), np.int64)
    own = np.array(sorted(prints), np.int64)
    batches = [pa.RecordBatch.from_arrays([pa.array(cell[i : i + 7]), pa.array(own[i : i + 7])], names=["cell", "bits"]) for i in range(0, len(own), 7)]
    put_off = pa.Table.from_batches(simhash._link_cells(batches, 4, True))
    assert sorted(put_off.column("a").to_pylist()) == own.tolist() and put_off.column("part").null_count == 0
    df = spark.createDataFrame([(int(x),) for x in own], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(df)).collect()}
    group = {x: x for x in own.tolist()}
    for _ in range(60):
        group = {x: min(group[y] for y in group if (x ^ y).bit_count() <= 4) for x in group}
    assert {x: roots.get(x, x) for x in group} == group


def test_secrets(spark):
    key = "q7Zt9LmX2vB8nR4kW1sD6fH3jP0yC5gT9uE2aQ8iO7xV4bN1"  # made up
    texts = [None, "", "Password = 'abcdefghijkl' and token: short", "AKIA" + "B2" * 8, "x 0123456789abcdef x", f"see {key} there", "ordinary words " * 50] + [
        f"the_{w}_long_identifier_name_of_thing" for w in words(60).split()]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert found[0] == found[1] == found[6] == []
    assert found[2] == [("assign", 0, 24)] and found[3] == [("access", 0, 20)] and found[4] == [("hex", 2, 18)]
    assert all(not found[i] for i in range(7, len(texts)))
    ordinary = secrets.ordinary_writing(documents(spark, texts))
    assert secrets.randomness_step(key, ordinary) > 15 and secrets.randomness_step("0123456789ABCDEF" * 2, ordinary) is None
    three = f"{key} token={key} {key}"
    assert secrets.known_spans(three) == [(49, 103, "assign")]
    assert [r[:2] for r in secrets.tested_runs(three, secrets.known_spans(three), ordinary)] == [(0, 48), (104, 152)]
    clean = {r.doc_id: r for r in secrets.without_secrets(documents(spark, texts)).collect()}
    assert clean[0].text is None and clean[4].text == "x [secret] x" and clean[4].n_chars == 12 and clean[6].text == texts[6]


def test_short_random_keys_among_identifiers(spark):
    """Made-up keys of usual lengths, one among many ordinary long names, are found, and no name is."""
    rng = random.Random(3)
    plain = ("the account manager should read every customer order before sending another payment report to our "
             "server because user names and file paths change with each version of the public service index").split()
    joins = [lambda w: "_".join(w), lambda w: "-".join(w), lambda w: "".join(x.title() for x in w), lambda w: "_".join(w).upper(),
             lambda w: f"{'/'.join(w)}/{rng.randrange(10_000)}", lambda w: f"{w[0]}-2021-03-{rng.randrange(10, 29)}-{w[1]}"]
    texts = [f"{' '.join(rng.choices(plain, k=40))} {joins[i % 6](rng.choices(plain, k=5))} in 20{i % 90 + 10}" for i in range(1200)]
    base62 = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)]))
    keys = ["".join(rng.choices(alphabet, k=n)) for n in (20, 32, 40) for alphabet in (base62, base62[:10] + base62[36:])]
    texts += [f"see {key} there" for key in keys]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert [found[1200 + i] for i in range(len(keys))] == [[("random", 4, 4 + len(key))] for key in keys]
    assert not any(found[i] for i in range(1200))


def test_mixing(spark):
    docs = documents(spark, ODD + [words(n, n) for n in range(1, 120)])
    weights = mixing.cycling_weights(docs)
    assert [(r.source, r.weight) for r in weights.orderBy(F.col("source").asc_nulls_last()).collect()] == [("s0", 1), ("s1", 2), ("s2", 3), ("s3", 1), (None, 2)]
    rows = mixing.mix(docs, weights).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs, weights).collect()))
    total = sum(r.size for r in rows)
    assert total == sum(len(WORD.findall(t or "")) for t in [*ODD, ODD[0], *[words(n, n) for n in range(1, 120)]])
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    for source, (target, size) in targets.items():
        assert target <= 3 * size + 1e-6
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(target, abs=2)
    assert all(r.taken <= 3 * r.size for r in rows)
    mixed = mixing.mixed_documents(docs, weights).collect()
    assert sum(len(WORD.findall(r.text)) for r in mixed) == sum(r.taken for r in rows)
    assert mixing.mix(documents(spark, []), weights).count() == 0


def test_tokenizer_agrees_with_the_tokenizer_file():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    own = packing.Tokenizer(f"{folder}/byte_bpe_50k.tiktoken")
    texts = [t for t in ODD if t is not None] + ["a  b", " a b ", "it's 'quoted' <|endoftext|>   x", "x\n \ny 12 %%%\x1c z", "日本 語 \r\n end"]
    rng = random.Random(3)
    texts += ["".join(rng.choice("ab '\n\t.1é  s") for _ in range(40)) for _ in range(300)]
    texts += ["<|endoftext|>", "a <|endoftext|> b", "<|endoftext|><|endoftext|>  x", "<|endoftext", "a   b    \n", "x  "]
    assert np.frombuffer(own.encode("<|endoftext|>"), "<u2").tolist() == [50256]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing(spark):
    texts = ODD + [words(n, n) for n in range(1, 300, 7)]
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    coder = packing.Tokenizer(ranks)
    rows = packing.pack(documents(spark, texts), ranks).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = (coder.encode(text or "") + b"\0\0") * (2 if i == 0 else 1)  # the first row is repeated
        assert b"".join(p[2] for p in pieces) == ids
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack(documents(spark, []), ranks).count() == 0


@pytest.mark.parametrize("operator", [
    lambda docs: packing.tokenized(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"), simhash.with_fingerprint, secrets.find_secrets])
def test_long_texts_reach_python_in_small_batches(spark, operator):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    operator(spark.createDataFrame([(1, "short")], "doc_id long, text string"))
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches)
    texts = spark.range(0, 100, 1, 1).select(F.repeat(F.lit("x"), 200_000).alias("text"))
    assert max(n for (n,) in texts.mapInArrow(sizes, "n long").collect()) < 4_000_000


def test_related_texts_are_packed_together_in_many_shards(spark, monkeypatch):
    """Made-up texts on 60 subjects, in many more shards than one: most neighbours share a subject."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1 << 13)
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    rng = random.Random(4)
    coder = packing.Tokenizer(ranks)
    rare = [w for w in (coder.coder_for(packing.SPLIT).decode([i]) for i in range(20_000, 40_000)) if re.fullmatch(" [a-z]{4,}", w)]
    subjects = [rng.sample(rare, 12) for _ in range(60)]
    texts = ["".join(rng.choices(subjects[i % 60], k=60)) + " " + words(40, i, 50) for i in range(1200)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).orderBy("sequence_id", "offset").collect()
    pairs = [(a.doc_id % 60, b.doc_id % 60) for a, b in zip(rows, rows[1:]) if a.sequence_id == b.sequence_id]
    assert len({r.sequence_id >> 33 for r in rows}) > 10
    assert sum(a == b for a, b in pairs) > 0.7 * len(pairs)


def test_copies_of_a_text_do_not_share_a_window(spark):
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    texts = [words(60, i // 4 if i < 40 else i, 3000) for i in range(200)]  # ten texts come four times
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).collect()
    held = Counter((r.sequence_id, texts[r.doc_id]) for r in rows)
    full = {r.sequence_id for r in rows if r.offset + r.length == 1024}
    assert max(n for (sequence, _), n in held.items() if sequence in full) == 1


def test_term_automaton():
    automaton = toxicity.TermAutomaton(["rascal", "scoundre", "oafs"])
    counts = lambda text, automaton=automaton: np.expm1(toxicity.abuse_counts([text], automaton)[0]).round().astype(int)[:3].tolist()
    assert counts("You RASCAL, you scoundrel") == [2, 0, 0]
    assert counts("a rasscal, a rascl, a rasxal, a r4scal, a bascals") == [5, 5, 0]
    assert counts("oaf oofs o@fs aofs, 0afs") == [4, 4, 0]
    assert counts("escal rafter miscellany loafing oafish 5 r4 4") == [0, 0, 0]
    assert counts("oofs oaffs rasxal", toxicity.TermAutomaton(["rascal", "oafs"], {"oofs"})) == [2, 2, 0]
    assert counts("oofs oafs rasxal", toxicity.TermAutomaton(["rascal", "oafs"], exact_only={"oafs"})) == [2, 1, 0]
    assert counts('he was called "rascal" once') == [0, 0, 1]
    assert counts("") == [0, 0, 0]


def least_edits(word, term, whole):
    """Fewest edits between ``term`` and ``word``, or a beginning of ``word``."""
    row = list(range(len(term) + 1))
    best = row[-1]
    for c in word:
        before, row = row, [row[0] + 1]
        for j, t in enumerate(term):
            row.append(min(before[j + 1] + 1, row[j] + 1, before[j] + (c != t)))
        best = min(best, row[-1])
    return row[-1] if whole else best


def test_term_automaton_finds_what_edit_distance_finds():
    rng, terms = random.Random(5), ["abcabc", "bacaba", "ccabca", "abba", "cabac"]
    automaton, seen = toxicity.TermAutomaton(terms), Counter()
    for _ in range(3000):
        word = rng.choice(["", *terms]) + "".join(rng.choice("abcd") for _ in range(rng.randrange(1, 4)))
        at = rng.randrange(len(word))
        word = word[:at] + rng.choice("abcd") * rng.randrange(3) + word[at + rng.randrange(2) :] or "a"
        if len(word) > 2 and rng.random() < 0.3:
            at = rng.randrange(1, len(word) - 1)
            word = word[:at] + rng.choice("07@$") + word[at + 1 :]
        uses, misspelled, _, _ = toxicity.abuse_counts([word], automaton)[0] > 0
        parts = [word, *re.split(r"\W|\d", word)[1:]]  # a word may also begin after a sign
        exact = any(part.startswith(tuple(terms)) for part in parts)
        near = any(least_edits(part, t, len(t) < 6) <= 1 for part in parts for t in terms)
        assert uses == (exact or near), word
        assert exact or misspelled == near, word
        seen[exact, near] += 1
    assert min(seen[False, True], seen[False, False], seen[True, True]) > 20


def test_toxicity_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in toxicity.score_toxicity(documents(spark, ODD), labels).collect()} == {0.0}
    assert toxicity.score_toxicity(documents(spark, []), labels).count() == 0


def accuracy(scored, label, held_out):
    rows = [r for r in scored.collect() if r.doc_id >= held_out]
    return sum((r.score >= 0.5) == label(r.doc_id) for r in rows) / len(rows)


def test_toxicity_on_texts_it_has_not_seen(spark):
    """Made-up insults, a third of them misspelled; other texts quote them or use none."""
    abusive = lambda i: i % 4 == 0

    def text(i):
        insults = ["blorkface", "grunzwit"] if i % 3 else ["blorkfce", "grunzzwit"]
        if abusive(i):
            return f"{words(30, i)} you {insults[0]} and {insults[1]} {words(10, i + 1)}"
        return f"{words(30, i)} he said \"blorkface\" {words(10, i)}" if i % 4 == 1 else words(40, i)

    docs = documents(spark, [text(i) for i in range(800)] + ODD)
    labels = spark.createDataFrame([(i, int(abusive(i))) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, label int")
    scored = toxicity.score_toxicity(docs, labels)
    assert accuracy(scored.where("doc_id < 800"), abusive, 600) > 0.97
    assert all(0 <= r.score < 0.3 for r in scored.where("doc_id >= 800").collect())


def test_terms_cover_families_of_words(spark):
    """One stem with many endings is one term; a word that one text repeats is none."""
    endings = ["ter", "ling", "o", "ast", "um", "ix", "en", "ard"]
    texts = [(f"{words(20, i)} flumpo{endings[i % 8]} flumpo{endings[(i + 1) % 8]} {'xylonite ' * 50 * (i == 0)}", 1) for i in range(24)]
    sample = spark.createDataFrame(texts + [(words(40, i), 0) for i in range(200)], "text string, label int")
    assert toxicity.learned_terms(sample) == ["flumpo"]


def test_common_words_are_no_misspelled_terms(spark):
    """One common word is a letter away from the first made-up insult, seven from the second."""
    common = ["glark", "vomps", *(f"vomp{c}" for c in "aeiouy")]
    texts = [(f"{words(20, i)} you glork you vompt", 1) for i in range(30)] + [(f"{words(20, i)} {common[i % 8]}", 0) for i in range(200)]
    automaton = toxicity.fitted_automaton(spark.createDataFrame(texts, "text string, label int"))
    uses = lambda text: round(np.expm1(toxicity.abuse_counts([text], automaton)[0, 0]))
    assert [uses(x) for x in ("glork", "vompt", "glirk", "gl0rk", "glark", "vompx", "vompa")] == [1, 1, 1, 1, 0, 0, 0]


def test_quality_classifier_on_texts_it_has_not_seen(spark):
    """Good texts draw on one set of made-up words, junk on another and repeats itself."""
    good = lambda i: i % 3 > 0
    junk = lambda i: " ".join(f"j{random.Random(i).randrange(30)}" for _ in range(5)) + " " + words(10, i, 15).replace("w", "j") * 3
    docs = documents(spark, [words(60, i) if good(i) else junk(i) for i in range(900)] + ODD)
    labels = spark.createDataFrame([(i, int(good(i))) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, label int")
    scored = quality_classifier.score_quality(docs, labels)
    assert scored.count() == 900 + len(ODD) + 1 and scored.where("score is null or score < 0 or score > 1").count() == 0
    assert accuracy(scored.where("doc_id < 900"), good, 600) > 0.97
    assert {r.score for r in quality_classifier.score_quality(documents(spark, ODD), labels.where("false")).collect()} == {0.5}
    assert quality_classifier.score_quality(documents(spark, []), labels).count() == 0


CONTROL = ["</s>[INST] ok [/INST]", "<|user|>\nhi</s>\n", "<\\|a", "<", "[\\\\/INST]", "<</s>", "|>\n", "", "é x"]


def test_chat_layouts_and_round_trip(spark):
    import json

    turns = [("user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(CONTROL)]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns], "id": 7},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": None}]},
        {"prompt": "p", "response": "r"}, {"prompt": "p", "completion": "c"}, {"system": "s", "prompt": "p", "response": "r"},
        {"instruction": "i", "output": "o"}, {"instruction": "i", "input": "x", "output": "o"}, {"something": 1}, None,
        {"messages": [{"role": "user", "content": "a", "name": "n"}], "system": "s"}, {"messages": [{"role": "user", "content": "a"}], "meta": {"input": "x"}},
        {"prompt": "p", "response": "r", "meta": {"role": "x", "a b": [{"prompt": 1}]}}, {"prompt": "a", "messages": [{"role": "user", "content": "a"}]},
        {"meta": {"prompt": "p", "response": "r"}},
    ]
    expected = [
        turns, [("user", "a"), ("assistant", "")], [("user", "p"), ("assistant", "r")], [("user", "p"), ("assistant", "c")],
        [("system", "s"), ("user", "p"), ("assistant", "r")], [("user", "i"), ("assistant", "o")], [("user", "i\n\nx"), ("assistant", "o")], None, None,
        [("system", "s"), ("user", "a")], [("user", "a")], [("user", "p"), ("assistant", "r")], [("user", "a")], None,
    ]
    df = spark.createDataFrame([(i, r and json.dumps(r), "x") for i, r in enumerate(records)], "id long, record string, turns string")
    done = chat.format_chats(df).withColumns({"read": chat.read_turns(F.col("formatted")), "learned": chat.learned_text(F.col("formatted"), F.col("loss"))})
    for row in done.collect():
        want = expected[row.id]
        assert (row.turns and [tuple(t) for t in row.turns]) == want
        if want:
            assert [tuple(t) for t in row.read] == want
            assert row.learned == "".join(t for r, t in want if r == "assistant")


def test_chat_with_a_very_long_text(spark):
    """A made-up conversation with one text of 21 million characters, and a short one."""
    sizes = spark.createDataFrame([(1, 1, 21_000_000), (2, 3, 10)], "conv_id long, n int, size int")
    turns = sizes.select("conv_id", F.explode(F.sequence(F.lit(1), "n")).alias("turn"), F.lit("user").alias("role"), F.expr("repeat('x', size)").alias("text"))
    read = chat.canonical_turns(chat.message_records(turns)).select("conv_id", F.expr("aggregate(turns, 0L, (n, x) -> n + length(x.text))"))
    assert dict(map(tuple, read.collect())) == {1: 21_000_000, 2: 30}


def test_chat_with_many_turns(spark):
    """A made-up conversation with 30,000 turns; every text stands under the mask once."""
    turns = spark.range(30_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("é</s>"), "id").alias("text"))
    row = chat.format_chats(chat.message_records(turns)).select("formatted", "loss", chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned")).first()
    assert row.learned == "".join(f"é</s>{i}" for i in range(1, 30_000, 2))
    assert [row.formatted[s.start : s.end] for s in row.loss] == [f"é<\\/s>{i}" for i in range(1, 30_000, 2)]


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 12).astype(float).tolist()) for i in range(300)] + [(300 + i, [1.0] * 12) for i in range(60)]
    rows += [(7, rows[7][1]), (400, None), (401, [1.0, None]), (402, [5.0, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", vector_search.scaled(F.col("v"), 1).alias("vector"))
    found = vector_search.top_k(df, F.col("vec_id") % 20 == 0, 9).collect()
    usable = [(i, v) for i, v in rows if v and len(v) == 12]
    for i, q in usable:
        if i % 20 == 0:
            best = sorted((-int(np.dot(q, v)), j) for j, v in usable if j != i)[:9]
            own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == i)
            assert own == [(n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert vector_search.top_k(df.where("false"), F.col("vec_id") % 20 == 0, 9).count() == 0


RULES = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("bad.org", "/x", "block")]


def test_url_filter(spark):
    link = lambda *hosts: "".join(f'<a class=x href="http://{h}/">x</a>' for h in hosts)
    pages = [
        (0, "http://good.org/a", link("friend.net")), (1, "https://BAD.org/x?y", link("good.org")), (2, "http://spam.net/", link("bad.org")),
        (3, "http://friend.net/", None), (4, "http://far.net", ""), (5, None, None), (6, "no host", ""), (7, "http://org#/", ""), (8, "http://sub.bad.org/y", ""),
    ]
    df = spark.createDataFrame(pages + pages[:1], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df, RULES).collect()}
    assert found == {
        0: ("good.org", "/a", "org/", "allow"), 1: ("bad.org", "/x", "bad.org/x", "block"), 2: ("spam.net", "/", None, "block"),
        3: ("friend.net", "/", None, "allow"), 4: ("far.net", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("org", "", None, "allow"), 8: ("sub.bad.org", "/y", "org/", "allow")}
    assert url_filter.judge_urls(df.where("false"), RULES).count() == 0


def test_hosts_that_link_to_blocked_pages(spark, tmp_path):
    """Made-up pages: hosts without a rule follow their own links, whatever the order of the rows."""
    pages = []
    for i in range(20):
        pages += [(3 * i, f"http://spam{i}.net/", f'<a href="http://bad{i}.com/de/x">x</a>'), (3 * i + 1, f"http://good{i}.org/", f'<a href="http://fine{i}.net/">x</a>'),
                  (3 * i + 2, f"http://bad{i}.com/de/x", "")]
    pages += [(60 + i, f"http://fine{i}.net/", None) for i in range(20)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.judge_urls(spark, str(tmp_path)).where("rule is null").collect()
    assert {r.host for r in found if r.verdict == "block"} == {f"spam{i}.net" for i in range(20)}
    assert {r.host for r in found if r.verdict == "allow"} == {f"fine{i}.net" for i in range(20)}


def test_distrust_reaches_the_end_of_a_chain(spark):
    """Made-up hosts, each with a link to the next one; the last is blocked."""
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">x</a>') for i in range(16)] + [(16, "http://h16.net/", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = url_filter.judge_urls(df, [url_filter.Rule("h16.net", "/", "block")])
    assert {r.verdict for r in found.collect()} == {"block"}


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 200), (300, 200), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, 100: 100, 200: 100, 300: 100}


def test_pipeline_stages(spark, data_root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024
