"""Hard negative mining for embedding models, using exact search over candidate lists shared by similar anchors."""
