"""SentencePiece encoding (as a max-plus parallel scan) and decoding."""

from perilworks.llm.pieces.codec import decode_texts, encode_texts

__all__ = ["decode_texts", "encode_texts"]
