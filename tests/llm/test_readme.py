"""Test that the example in the tagtide.llm README runs as written."""

import re
from importlib.resources import files

from tests.llm.corpus import make_documents, prose


def test_readme_example_filters_deduplicates_and_packs_documents(
    spark, tokenizer_file, tmp_path
):
    docs_df = make_documents(
        spark, [(1, prose(1)), (2, prose(1)), (3, "too short"), (4, prose(2))]
    )
    namespace = {
        "docs": docs_df,
        "lake": str(tmp_path),
        "tokenizer_file": tokenizer_file,
    }
    readme = (files("tagtide.llm") / "README.md").read_text()
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    (sequence,) = namespace["sequences"].collect()
    assert sorted(piece.doc_id for piece in sequence.pieces) == [1, 4]
