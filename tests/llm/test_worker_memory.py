"""What a worker process keeps between tasks."""

import weakref

import pyarrow as pa

from cuadra.llm.packing import pack_documents
from cuadra.llm.tokens import encoder_for, tokenizer_file
from cuadra.llm.word_hash import small_batches


def test_encoder_stays_until_a_task_of_another_kind():
    encoder = weakref.ref(encoder_for(tokenizer_file()))
    assert encoder() is encoder_for(tokenizer_file())
    batch = pa.RecordBatch.from_pydict({"text": ["one", "two"]})
    assert [b.num_rows for b in small_batches(iter([batch]), 0)] == [2]
    assert encoder() is None


def test_few_remembered_words_give_the_same_pieces(spark):
    texts = [(i, " ".join(f"word{(i * k) % 97}" for k in range(40 * i))) for i in range(40)]
    table = spark.createDataFrame([*texts, (99, None)], "doc_id long, text string").coalesce(1)
    few, many = (pack_documents(table, tokenizer_file(), max_words=n).collect() for n in (3, 1000))
    assert sorted(few) == sorted(many) and len(few) > 41
    encoder = encoder_for(tokenizer_file(), max_words=3)
    for _, text in texts[:3]:
        encoder.encode(text)
    encoder.encode("a b")
    assert set(encoder.words) == {"b"}
