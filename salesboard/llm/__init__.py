"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames of documents, pages or
conversations, and ``jobs`` applies them to a folder of input tables:

* ``token_counts``    - tokens per document, for length limits and budgets.
* ``url_rules``       - allow or block web pages by host and path rules.
* ``exact_dedup``     - groups of equal texts and the copy to keep.
* ``chat_format``     - conversations as training text with a loss mask.
* ``simhash``         - groups of near-equal texts by 64-bit fingerprints.
* ``attention_lm``    - how predictable each text is to a small trained model.
* ``bpe``             - byte-pair encoding and decoding.
* ``decontamination`` - documents that repeat benchmark questions.
* ``private_data``    - personal data, and terms that give it away.
* ``language_id``     - the language of each document.
* ``whitening``       - embeddings along independent components of equal variance.
* ``token_alignment`` - how the tokens of two vocabularies cover the same text.
* ``sentence_pieces`` - SentencePiece encoding that knows each piece's bytes.
"""
