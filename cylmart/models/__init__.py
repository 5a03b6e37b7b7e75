"""Models that predict a cylinder's price, and whether a complaint will end in a replacement."""
