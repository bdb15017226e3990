import pytest

from mutscape.sources import fasta
from tests.conftest import lines_df


def proteins_of(spark, text):
    rows = fasta.ingest_proteins(lines_df(spark, text)).orderBy("protein_ord").collect()
    return [(r.protein_id, r.sequence, r.protein_ord) for r in rows]


def test_preamble_indented_header_and_inner_marks(spark):
    got = proteins_of(spark, "junk\n>p1 a>b\nac\n\n de \n  > p2\nG*")
    assert got == [("p1", "ACDE", 1), ("p2", "G*", 2)]


def test_crlf_empty_record_and_inner_space(spark):
    got = proteins_of(spark, ">p1\r\n>p2\r\nA C\r\n")
    assert got == [("p1", "", 1), ("p2", "A C", 2)]


def test_repeated_id_keeps_last_sequence_at_first_place(spark):
    got = proteins_of(spark, ">a\nAA\n>b\nCC\n>a\nDD")
    assert got == [("a", "DD", 1), ("b", "CC", 2)]


def test_ids_keep_case(spark):
    got = proteins_of(spark, ">Ab\nAA\n>aB\nCC")
    assert got == [("Ab", "AA", 1), ("aB", "CC", 2)]


def test_empty_input_and_bare_header_fail(spark):
    with pytest.raises(fasta.FastaError):
        fasta.ingest_proteins(lines_df(spark, ""))
    with pytest.raises(fasta.FastaError):
        fasta.ingest_proteins(lines_df(spark, ">\nAC"))


def test_records_do_not_span_files(spark):
    a = lines_df(spark, ">x\nAA", "a.fa")
    b = lines_df(spark, "CC\n>y\nGG", "b.fa")
    got = fasta.ingest_proteins(a.unionByName(b)).orderBy("protein_ord").collect()
    assert [(r.protein_id, r.sequence) for r in got] == [("x", "AA"), ("y", "GG")]


def test_small_blocks_give_same_records(spark):
    from mutscape.operators import ordering

    text = "pre\n>p1\nAC\nDE\n\n>p2\nFG\nHI\nKL\n>p3\n>p4\nMN"
    df = lines_df(spark, text)
    tagged = df.withColumn("marker", df.line.substr(1, 1))
    tagged = tagged.withColumn(
        "marker", tagged.marker.__eq__(">").cast("string")
    ).replace("false", None, subset=["marker"])
    small = ordering.fill_forward(tagged, ["file_name"], "line_no", "marker", "m", block_size=2)
    big = ordering.fill_forward(tagged, ["file_name"], "line_no", "marker", "m", block_size=1000)
    key = lambda d: sorted((r.line_no, r.m.o if r.m else None) for r in d.collect())
    assert key(small) == key(big)


def test_duplicates_and_empty_records(spark):
    df = lines_df(spark, ">a\nAA\n>b\n>a\naa\n>a\nCC")
    dups = fasta.duplicate_ids(df).collect()
    assert [(r.protein_id, r.n_records, r.n_sequences) for r in dups] == [("a", 3, 2)]
    empties = fasta.empty_records(df).collect()
    assert [(r.protein_id, r.line_no) for r in empties] == [("b", 3)]


def test_file_summary(spark):
    df = lines_df(spark, "# c\r\n\r\n>a x\r\nAC\r\n>b\r\n>a\r\nGG\r", "s.fa")
    (row,) = fasta.file_summary(df).collect()
    assert (row.lines, row.crlf_lines, row.headers, row.empty_records) == (7, 7, 3, 1)
    assert (row.preamble_lines, row.residues, row.distinct_ids) == (1, 4, 2)
