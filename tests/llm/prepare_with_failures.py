"""Test task retries by running the operators on input whose tasks all fail on the first attempt."""

from pyspark import TaskContext

from newsgauge.llm.divergence import fit_profiles, measure_divergence
from newsgauge.llm.fingerprints import Fingerprinter
from newsgauge.llm.merkle import build_manifest, compute_root_from_proof, leaf_digest
from newsgauge.llm.near_dedup import find_near_duplicates
from newsgauge.llm.packing import pack_documents
from newsgauge.llm.passage_dedup import find_repeated_passages
from newsgauge.llm.piece_encoding import encode_pieces
from newsgauge.llm.piece_model import PieceModel
from newsgauge.llm.queries import PACKING_TOKENIZER, PIECE_MODEL, tokenizer_file
from newsgauge.llm.token_alignment import align_tokens
from newsgauge.session import build_session
from tests import samples
from tests.llm import corpora


def fail_once(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("this attempt is lost on purpose")


if __name__ == "__main__":
    settings = {"spark.master": "local[2, 3]", "spark.sql.shuffle.partitions": "2"}
    spark = build_session(settings=settings)
    spark.sparkContext.setLogLevel("OFF")
    rows = [(n, corpora.prose(200, n % 10), "en") for n in range(20)]
    docs = samples.frame(spark, rows, "doc_id long, text string, lang string").coalesce(
        1
    )
    docs = docs.mapInArrow(fail_once, docs.schema)

    assert measure_divergence(docs, fit_profiles(docs)).filter("kept").count() == 20
    assert find_near_duplicates(docs).filter("component_id = doc_id % 10").count() == 20
    assert find_repeated_passages(docs).filter("start = 0 AND end = 200").count() == 10
    assert (
        pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))
        .filter("start = 0")
        .count()
        == 20
    )
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    assert encode_pieces(docs, model, verify=True).filter("round_trip").count() == 20
    files = map(tokenizer_file, (PACKING_TOKENIZER, PIECE_MODEL))
    assert align_tokens(docs, *files).filter("n_groups >= 200").count() == 20
    assert docs.select(Fingerprinter().fingerprint("text")).distinct().count() == 10
    leaves = docs.select("doc_id", "lang", leaf_digest("text").alias("leaf"))
    manifest = build_manifest(leaves, group="lang")
    assert (
        manifest.filter(compute_root_from_proof("leaf") == manifest.root).count() == 20
    )
