"""Jobs over a folder of landed tables. Every function takes the session and
the folder (``base``) and returns a DataFrame; jobs that write outputs put
them in a fresh folder below the session's shared work area and return what
they wrote, read back."""
