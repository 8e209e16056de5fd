"""Handwritten HTML test pages with layouts that are not in the labeller's training data."""

A = "The river rose overnight and by morning the lower meadows lay under a sheet of brown water that reached the mill."
PARAGRAPH_B = "Farmers had moved their herds the evening before, warned by the gauge upstream, and no animal was lost."
C = "Repairs to the footbridge will begin once the level falls, which the water board expects early next week."
D = "I have lived beside that river for forty years and I have never seen it come up as fast as it did this time."
TITLE = "Flood reaches the old mill"
MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Front", "Valley", "Weather", "Sport", "Letters")
)
TEASERS = "".join(
    f'<li><a href="#">{name}</a></li>'
    for name in ("Fair returns to the green", "New bus times")
)

# Maps each layout name to (HTML, expected article lines).
PAGES = {
    "semantic": (
        f"<!DOCTYPE html><html><head><title>{TITLE}</title><style>p{{color:red}}</style></head><body><header><h1>"
        f"Valley Post</h1><nav><ul>{MENU}</ul></nav></header><main><article><h1>{TITLE}</h1><p>{A}<p>{PARAGRAPH_B}<h2>What next"
        f"</h2><p>{C}</article></main><aside><h3>Elsewhere</h3><p>{D}</p></aside><footer>Valley Post</footer>",
        [TITLE, A, PARAGRAPH_B, "What next", C],
    ),
    "class names": (
        f'<div id="top-header"><a href="/">Valley Post</a></div><div class="mainMenu"><ul>{MENU}</ul></div>'
        f'<div id="wrap"><div class="post"><h2>{TITLE}</h2><p>{A}</p><div class="ad-box">Boots that keep the water out,'
        f' half price today</div><p>{PARAGRAPH_B}</p></div><div id="comments"><h3>2 comments</h3><div class="comment">'
        f"<b>Robin</b><p>{D}</p></div>"
        f'<div class="comment"><b>Sam</b><p>{C}</p></div></div></div><div id="footer">Printed and published here</div>',
        [TITLE, A, PARAGRAPH_B],
    ),
    "bare": (
        f'<div class="x1"><ul>{MENU}</ul></div><div class="x2"><h1>{TITLE}</h1><p>{A}</p><p>{PARAGRAPH_B}</p><p>{C}</p></div>'
        f'<div class="x3"><ul>{TEASERS}</ul></div><div class="x4">&copy; Valley Post. All rights reserved.</div>',
        [TITLE, A, PARAGRAPH_B, C],
    ),
    "table": (
        f'<table><tr><td class="menu"><ul>{MENU}</ul><td class="content"><h1>{TITLE}</h1><p>{A}<p>{PARAGRAPH_B}'
        '<tr><td colspan=2 class="footer">Valley Post</table>',
        [TITLE, A, PARAGRAPH_B],
    ),
    "interrupted": (
        '<div class="cookie-notice"><p>This site stores small files on your device.</p><button>Fine</button></div>'
        f"<article><header><h1>{TITLE}</h1></header><p>{A}</p><aside><ul>{TEASERS}</ul></aside><ul><li>Sandbags</li>"
        "<li>Two pumps</li></ul><form><label>Get the weekly letter</label><input name=q><button>Go</button></form>"
        f'<blockquote>{PARAGRAPH_B}</blockquote><p>See the <a href="/map">map</a> for <em>closed</em> roads.</p>'
        f'<section class="comments"><article><p>{D}</p></article></section></article>',
        [
            TITLE,
            A,
            "Sandbags",
            "Two pumps",
            PARAGRAPH_B,
            "See the map for closed roads.",
        ],
    ),
    "no article": (
        f"<nav><ul>{MENU}</ul></nav><footer>Valley Post, Mill Lane</footer>",
        [],
    ),
    "only paragraphs": (f"<p>{A}</p><p>{PARAGRAPH_B}</p>", [A, PARAGRAPH_B]),
    "only text": (A, [A]),
}
