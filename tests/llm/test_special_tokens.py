"""Special tokens count only as the tokenizer file writes them.  All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from termsync.llm import bpe, queries, token_records

TEXTS = ["a <|ENDOFTEXT|> b", "<|EndOfText|>", "x<|StartOfText|>, Y", "<|endoftext|> <|startoftext|>", "DON'T Stop-It, NOW: A1B2"]


def test_special_tokens_in_other_cases_are_ordinary_text(spark):
    path = queries.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    expected = {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in enumerate(TEXTS)}
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    coded = bpe.encode_and_decode(docs, path).select("doc.doc_id", "ids").collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in coded} == expected
    folder = token_records.new_records_folder(spark)
    token_records.write_token_records(docs, folder, path, end_id=1)
    records = token_records.read_token_records(spark, folder, path).collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in records} == {i: [*ids, 1] for i, ids in expected.items()}
