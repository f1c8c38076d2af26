"""Models trained on the processed zone: ratings, sentiment, helpfulness, segments, bots and topics."""
