WITH {replies}
SELECT request_id, lookup_text, verdict, digest FROM replies
