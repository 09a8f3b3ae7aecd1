"""Short-read search against a plain edit matrix over whole contigs; all sequences are made up."""

import random

import pandas as pd

from strandworks.functions import edits
from strandworks.operators import edit_search
from strandworks.operators.edit_search import bounded_search

COMPLEMENT = str.maketrans("ACGTN", "TGCAN")


def plain_ends(read, text):
    row = list(range(len(read) + 1))
    out = [row[-1]]
    for letter in text:
        new = [0]
        for i, base in enumerate(read):
            new.append(min(row[i] + (base != letter or base not in "ACGT"), row[i + 1] + 1, new[i] + 1))
        row = new
        out.append(row[-1])
    return out


def edited(rng, seq, n, gaps=True):
    seq = list(seq)
    for _ in range(n):
        at = rng.randrange(len(seq))
        kind = rng.choice("xid" if gaps else "x")
        if kind == "x":
            seq[at] = rng.choice("ACGT".replace(seq[at] if seq[at] in "ACGT" else "A", ""))
        elif kind == "i":
            seq.insert(at, rng.choice("ACGT"))
        else:
            del seq[at]
    return "".join(seq)


def test_distances_equal_a_plain_matrix():
    rng = random.Random(3)
    texts = ["".join(rng.choice("ACGTN" if i % 5 == 0 else "ACGT") for _ in range(rng.choice([40, 90, 200]))) for i in range(30)]
    reads = [edited(rng, (t * 2)[5:5 + rng.choice([20, 64, 65, 130])], 3) for t in texts]
    for read, text, got in zip(reads, texts, edits.end_distances(reads, texts)):
        assert got[:len(text) + 1].tolist() == plain_ends(read, text)


def test_every_place_within_the_budget(spark):
    rng = random.Random(8)
    draw = lambda n: "".join(rng.choice("ACGT") for _ in range(n))
    repeat = draw(120)
    copies = [edited(rng, repeat, n, gaps=False) for n in (0, 1, 2, 3, 4)]
    contigs = [draw(300) + copies[0] + draw(77) + copies[1].translate(COMPLEMENT)[::-1] + "NNNN" + draw(50) + copies[2],
               copies[3] + draw(200) + "A" * 60 + draw(30) + "ACGTT" * 20 + draw(40) + copies[4]]
    reads = []
    for i in range(60):
        text = rng.choice(contigs)
        at = rng.randrange(len(text) - 101)
        read = edited(rng, text[at:at + 101], rng.choice([0, 2, 5, 7]))
        reads.append(read if i % 2 else read.translate(COMPLEMENT)[::-1])
    spread = list(repeat[10:111])
    for at in (8, 26, 44, 62, 80):  # no 19 bases in a row are left
        spread[at] = "A" if spread[at] != "A" else "C"
    reads += [repeat[:101], "".join(spread), "A" * 40, draw(101), "ACGTT" * 8, "AC", "N" * 50, contigs[0][:60], "GG" + contigs[0][:60]]
    frame = spark.createDataFrame([("f", i, r, 5 if len(r) > 60 else 2) for i, r in enumerate(reads)], "file string, rec_no long, seq string, d int")
    width = 10_000  # tiles of the genome
    tiles = spark.createDataFrame([(i, 0, 0, c) for i, c in enumerate(contigs)], "rid int, tile long, start long, seq string")
    sizes = spark.createDataFrame([(i, len(c)) for i, c in enumerate(contigs)], "rid int, len long")
    assert max(map(len, contigs)) < width
    got = bounded_search(frame, tiles, sizes).collect()
    want = set()
    for i, read in enumerate(reads):
        budget = 5 if len(read) > 60 else 2
        for rid, text in enumerate(contigs):
            for is_rev in (False, True):
                own = read.translate(COMPLEMENT)[::-1] if is_rev else read
                ends = plain_ends(own, text)
                plain = {e for e in range(len(own), len(text) + 1) if sum(a != b or a == "N" for a, b in zip(own, text[e - len(own):e])) == ends[e]}
                within = [e for e, n in enumerate(ends) if n <= budget and len(own) > budget]
                for e in within:
                    near = [x for x in within if x != e and abs(x - e) <= budget]
                    if any(ends[x] < ends[e] for x in near) or e not in plain and any(ends[x] == ends[e] and (x in plain or x < e) for x in near):
                        continue
                    want.add((i, rid, is_rev, e, ends[e]))
    assert {(r.rec_no, r.rid, r.is_rev, r.re, r.nm) for r in got} == want and len(got) == len(want)
    assert sum(w[0] == 60 for w in want) == 5 and any(w[0] == 61 for w in want)
    for r in got:
        text, own = contigs[r.rid], reads[r.rec_no].translate(COMPLEMENT)[::-1] if r.is_rev else reads[r.rec_no]
        q, at, nm, number = 0, r.rb, 0, ""
        for c in r.cigar:
            if c.isdigit():
                number += c
                continue
            n, number = int(number), ""
            nm += n if c != "M" else sum(a != b for a, b in zip(own[q:q + n], text[at:at + n]))
            q, at = q + n * (c != "D"), at + n * (c != "I")
        assert (q, at, nm) == (len(own), r.re, r.nm)


def test_only_pairs_that_fit_are_looked_at_one_by_one(monkeypatch):
    rng, looked = random.Random(4), []
    places = edit_search.placements
    monkeypatch.setattr(edit_search, "placements", lambda *pair: looked.append(pair) or places(*pair))
    refs = ["".join(rng.choice("ACGT") for _ in range(150)) for _ in range(40)]
    reads = [refs[0][9:110], *("".join(rng.choice("ACGT") for _ in range(101)) for _ in refs[1:])]
    rows = [("f", i, 101, 5, 0, False, 0, 0, ref, read) for i, (read, ref) in enumerate(zip(reads, refs))]
    pairs = pd.DataFrame(rows, columns=["file", "rec_no", "n", "d", "rid", "is_rev", "bin", "ws", "ref", "oread"])
    found = pd.concat(edit_search._search([pairs]))
    assert found[["rec_no", "rb", "re", "nm"]].values.tolist() == [[0, 9, 110, 0]] and len(looked) == 1


def test_pieces_of_all_sizes_need_one_pass_over_the_genome(spark, capsys):
    rng = random.Random(12)
    genome = "".join(rng.choice("ACGT") for _ in range(300))
    tiles = spark.createDataFrame([(0, 0, 0, genome)], "rid int, tile long, start long, seq string")
    reads = spark.createDataFrame([("f", n, genome[20:20 + n], 2, n) for n in (30, 40, 50, 60, 70)], "file string, rec_no long, seq string, d int, n int")
    bins = edit_search.candidate_bins(edit_search.read_pieces(reads), tiles)
    bins.explain()
    assert capsys.readouterr().out.count("MapInPandas") == 1
    assert {(b.rec_no, b.bin) for b in bins.collect()} == {(n, 0) for n in (30, 40, 50, 60, 70)}
