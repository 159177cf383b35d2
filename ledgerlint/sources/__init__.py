"""Readers and writers: raw text feeds, CSV exchange files, landing and stores."""
