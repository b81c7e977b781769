import random
import re

from pyspark.sql.functions import col, struct

from cabstand.llm import spans
from tests.comparing import evaluate_column


def test_find_and_replace_use_code_point_offsets_across_blocks(spark):
    rng = random.Random(0)
    sizes = [0, 1, 255, 256, 257, 512, 5000, 40_000]
    texts = [
        "".join(rng.choices("é😀\n\rx", [99, 99, 9, 9, match_weight], k=n))
        for n in sizes
        for match_weight in (1, 99)
    ]
    text_col = col("text")
    spans_col = spans.find_spans(text_col, "run", "x+")
    result_col = struct(
        spans.format_spans(spans_col),
        spans.replace(text_col, spans_col, spans.placeholder),
    )
    for text, result in zip(
        texts,
        evaluate_column(spark, result_col, "text string", zip(texts)),
        strict=True,
    ):
        expected_spans = ",".join(
            f"run:{match.start()}:{match.end()}" for match in re.finditer("x+", text)
        )
        assert list(result.values()) == [expected_spans, re.sub("x+", "[RUN]", text)]
