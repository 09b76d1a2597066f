"""Score documents with count-based language models trained on the corpus itself."""

from policymart.llm.scoring.documents import score_documents

__all__ = ["score_documents"]
