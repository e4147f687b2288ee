"""Text corpus preparation for language model training.

* ``warc`` archives web pages by content, and ``main_text`` extracts their articles.
* ``language``, ``quality`` and ``toxicity`` train document classifiers.
* ``exact_copies`` and ``near_copies`` find duplicates, and ``neighbours`` searches embeddings.
* ``mixing`` samples a corpus to match target weights, and ``tokenizer`` encodes it as token ids.
* ``queries`` applies each of them to the tables in a data folder.

The rest of rolesift does not depend on this package.
"""
