"""Unoptimized pure-Python reference implementations of every analysis. They share no code with the library."""
