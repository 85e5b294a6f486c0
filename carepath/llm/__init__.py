"""Jobs that prepare language-model training data from documents, pages and vectors."""
