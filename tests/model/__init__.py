"""A simple but slow brute-force reference implementation in plain Python that shares no logic with the library."""
