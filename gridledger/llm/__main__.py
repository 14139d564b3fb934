"""Run a corpus query and write its result: ``python -m gridledger.llm QUERY DATA OUTPUT``."""

from gridledger.llm.command import store
from gridledger.llm.duplicates import near_duplicate_groups
from gridledger.llm.extraction import page_main_texts
from gridledger.llm.fingerprints import document_fingerprints
from gridledger.llm.language import language_predictions
from gridledger.llm.licenses import license_labels
from gridledger.llm.mixing import temperature_mix
from gridledger.llm.packing import packed_pieces
from gridledger.llm.search import top_inner_products
from gridledger.llm.substrings import repeated_passage_removal
from gridledger.llm.surrogates import pseudonymised_documents

QUERIES = {
    query.__name__: query
    for query in (
        document_fingerprints,
        language_predictions,
        license_labels,
        near_duplicate_groups,
        packed_pieces,
        page_main_texts,
        pseudonymised_documents,
        repeated_passage_removal,
        temperature_mix,
        top_inner_products,
    )
}

if __name__ == "__main__":
    store(QUERIES)
