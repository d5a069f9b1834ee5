"""``python -m ratebook.llm <query> --data-dir DATA``."""

from ratebook.cli import main
from ratebook.llm import queries

COMMANDS = (
    queries.url_verdicts,
    queries.page_main_texts,
    queries.document_languages,
    queries.document_quality,
    queries.similar_documents,
    queries.embedding_duplicates,
    queries.repeated_passages,
    queries.corpus_mix,
    queries.packed_pieces,
    queries.document_shards,
)

if __name__ == "__main__":
    main(queries={command.__name__: command for command in COMMANDS})
