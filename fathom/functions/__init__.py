"""Column expressions and small per-row helpers: text, HTTP headers, URLs, HTML, edit distance, joins."""
