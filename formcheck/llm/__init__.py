"""Jobs that turn raw documents, web pages and conversations into language-model training data."""
