"""Remove long duplicate substrings using bucket-pointer refinement of the corpus suffixes."""
