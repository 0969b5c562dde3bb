"""Detect licence notices and SPDX identifier tags in documents, and score each text's permissiveness."""
