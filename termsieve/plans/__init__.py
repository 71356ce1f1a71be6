"""DataFrame utilities that make query plans robust to skew, data growth and executor loss."""
