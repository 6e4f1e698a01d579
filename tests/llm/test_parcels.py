import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark import TaskContext

from swelter.llm.parcels import Parcel, gather, receive_messages, send_blocks
from swelter.llm.scratch import checkpoint_and_cleanup
from swelter.llm.texts import rebatch_by_bytes, split_words
from tests.llm.corpus import documents
from tests.rows import to_sorted_tuples


@settings(deadline=None)
@given(
    arrays(
        st.sampled_from(["bool", "uint8", "int64", "float32"]), array_shapes(min_side=0)
    )
)
def test_parcel_serialization_round_trips_arrays(array):
    (deserialized,) = Parcel.of(0, "kind", 0, array.T).open()

    np.testing.assert_array_equal(deserialized, array.T, strict=True)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\x00\x0b\x1c\x85")))
def test_split_words_respects_document_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])

    tokens = words.vocabulary.take(words.codes).to_pylist()
    result = [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert result == [(text or "").encode().split() for text in texts]


def test_rebatch_merges_small_batches_and_splits_large_ones():
    batches = [["a" * 400], ["b" * 400], ["c" * 400, "d" * 5000, None]]

    rebatched = rebatch_by_bytes(
        (pa.record_batch({"text": texts}) for texts in batches), limit=1000
    )

    assert [len(batch) for batch in rebatched] == [2, 1, 1, 1]


def test_task_retries_do_not_drop_or_duplicate_messages(spark):
    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def send(block_id, block):
        yield Parcel.of(block_id % 5, "ids", block_id, block["doc_id"].to_numpy())
        fail_first_attempt()

    def receive(address, messages):
        yield pa.record_batch(gather(messages["ids"]), ["doc_id"])
        fail_first_attempt()

    docs = documents(spark, [(doc_id, "text") for doc_id in range(100)]).select(
        "doc_id", "text"
    )
    received = checkpoint_and_cleanup(
        receive_messages(send_blocks(docs, 1000, send), 5, receive, "doc_id bigint")
    )

    assert to_sorted_tuples(received) == [(doc_id,) for doc_id in range(100)]
