-- Landed files whose path ends in xml, case-sensitive.
SELECT path, content, landed_at FROM definition_files WHERE suffix(path, 'xml')
