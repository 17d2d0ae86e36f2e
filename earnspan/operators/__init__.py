"""Generic DataFrame operators that contain no billing logic and stay parallel under key skew."""
