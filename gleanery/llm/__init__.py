"""Operators that prepare a text corpus for training a language model.

===================== =========================================================================================
``quality_rules``     filter out outlier documents, using robust statistics per language and source
``quality_scorer``    score quality with a linear model trained on weak heuristic labels
``toxicity``          score toxicity with a recurrent network over all windows of a text
``fingerprints``      compute text sketches to estimate similarity and containment
``near_duplicates``   find exact clusters of near-duplicate documents
``vector_duplicates`` find clusters of near-duplicate embeddings
``secret_scan``       detect credentials and high-entropy strings
``pseudonyms``        pseudonymise personal numbers, dates and addresses with keyed, format-preserving values
``collocations``      find collocations (strongly associated word sequences) in each language
``pieces``            encode and decode with a SentencePiece BPE model
``alignment``         align the tokens of two tokenizers; ``link_counts`` reports which token ids correspond
``chat``              render conversations as text with chat markers and a loss mask
``packing``           pack tokenised documents into fixed-length sequences
===================== =========================================================================================

Operators that add columns preserve all input columns, except that a new column overwrites one with the same name.
``queries`` applies each operator to whole landed tables. No other part of the library depends on this package.
"""
