import shlex

import pytest

from eventpipe.llm.__main__ import main

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


@pytest.mark.parametrize(
    ("line", "column", "drops_rows"),
    [
        ("drop-copies", "source", True),
        ("drop-near-copies --min-percent 90", "source", True),
        ("drop-toxic --threshold 0.5", "source", True),
        ("drop-low-quality --stratum source", "source", True),
        ("mix --weights src1=2,src2=1 --share 0.05", "source", True),
        ("sanitise", "source", False),
        ("identify-languages --examples DATA", "lang_pred", False),
        (
            "count-tokens --tokenizer byte_bpe_50k.json --cache OUT/cache",
            "n_tokens",
            False,
        ),
        ("encode --tokenizer byte_bpe_50k.json", "ids", False),
        ("shard --maps OUT/maps --shards 3", "shard", False),
    ],
)
def test_command_writes_output(spark, sample_data, tmp_path, line, column, drops_rows):
    line = f"{line} --data DATA --out OUT/result"
    main(shlex.split(line.replace("DATA", sample_data).replace("OUT", str(tmp_path))))
    result_df = spark.read.parquet(str(tmp_path / "result"))
    num_dropped = (
        spark.read.parquet(f"{sample_data}/documents.parquet").count()
        - result_df.count()
    )
    assert column in result_df.columns and not result_df.isEmpty()
    assert num_dropped > 0 if drops_rows else num_dropped == 0
